WITH sightings AS (
    SELECT DISTINCT feed, source_id, fetch_day, dense_rank() OVER (PARTITION BY feed ORDER BY fetch_day) AS day_no,
           max(fetch_day) OVER (PARTITION BY feed) AS feed_end
    FROM feed_records
),
runs AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY feed, source_id ORDER BY day_no) AS run
    FROM sightings
    WHERE source_id IS NOT NULL
)
SELECT feed, source_id, row_number() OVER (PARTITION BY feed, source_id ORDER BY run)::INT AS spell,
       min(fetch_day) AS first_day, max(fetch_day) AS last_day, count(*)::INT AS days_seen,
       max(fetch_day) = feed_end AS still_listed
FROM runs
GROUP BY feed, source_id, run, feed_end
