-- Each logged answer once, with its UTC day and whether it is good.
SELECT *, make_timestamp(epoch_us(fetched_at))::DATE AS day,
       coalesce(status = 200 AND CASE WHEN json_valid(body) THEN json_type(body, '$.results') END = 'ARRAY', false) AS is_good
FROM (SELECT DISTINCT * FROM feed_pages)
