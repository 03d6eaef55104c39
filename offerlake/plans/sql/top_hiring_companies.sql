SELECT location AS country, row_number() OVER (PARTITION BY location ORDER BY count(*) DESC, company)::INT AS rank,
       company, count(*) AS offers, count(DISTINCT name) AS titles,
       count(*) / sum(count(*)) OVER (PARTITION BY location) AS share
FROM current_offers
WHERE company <> ''
GROUP BY location, company
QUALIFY rank <= 10
