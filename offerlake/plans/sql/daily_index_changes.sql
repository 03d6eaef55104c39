WITH versions AS (
    SELECT _id, fetch_day, struct_pack(name, location, tags, company, content) AS version
    FROM all_offers
    QUALIFY _id IS NULL OR row_number() OVER (PARTITION BY _id, fetch_day ORDER BY feed DESC, record_id DESC) = 1
),
outcomes AS (
    SELECT fetch_day,
           CASE WHEN _id IS NULL THEN 'without_id'
                WHEN row_number() OVER history = 1 THEN 'inserted'
                WHEN version IS DISTINCT FROM lag(version) OVER history THEN 'changed'
                ELSE 'unchanged' END AS outcome
    FROM versions
    WINDOW history AS (PARTITION BY _id ORDER BY fetch_day)
)
SELECT fetch_day, count(*) FILTER (outcome = 'inserted') AS inserted, count(*) FILTER (outcome = 'changed') AS changed,
       count(*) FILTER (outcome = 'unchanged') AS unchanged, count(*) FILTER (outcome = 'without_id') AS without_id,
       (sum(count(*) FILTER (outcome IN ('inserted', 'without_id'))) OVER (ORDER BY fetch_day))::BIGINT AS table_size
FROM outcomes
GROUP BY fetch_day
