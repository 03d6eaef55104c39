SELECT date::DATE AS day, location AS country, count(DISTINCT _id) AS offers
FROM all_offers
WHERE _id IS NOT NULL
GROUP BY ALL
