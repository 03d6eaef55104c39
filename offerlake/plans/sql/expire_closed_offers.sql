-- An offer expires on the first run day more than seven days after its fetch, unless its id is seen again by then.
WITH run_days AS (SELECT DISTINCT fetch_day AS run_day FROM all_offers),
dated AS (
    SELECT *,
        (SELECT min(run_day) FROM run_days WHERE run_day > fetch_day + 7) AS expired_on,
        CASE WHEN _id IS NOT NULL
            THEN lead(fetch_day) OVER (PARTITION BY _id ORDER BY fetch_day, feed, record_id) END AS replaced_on
    FROM all_offers)
SELECT feed, record_id, fetch_day, _id, name, company, expired_on,
    CASE WHEN expired_on IS NOT NULL THEN '{"delete":{"_index":"jobs","_id":"' || _id || '"}}' END AS action
FROM dated
WHERE replaced_on IS NULL OR replaced_on > expired_on
