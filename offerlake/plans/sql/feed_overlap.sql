SELECT _id, count(*) FILTER (feed = 'nested') AS nested_rows, count(*) FILTER (feed = 'flat') AS flat_rows,
       min(fetch_day) FILTER (feed = 'nested') AS nested_first, min(fetch_day) FILTER (feed = 'flat') AS flat_first,
       (flat_first - nested_first)::INT AS lead_days
FROM all_offers
WHERE _id IS NOT NULL
GROUP BY _id
HAVING nested_rows > 0 AND flat_rows > 0
