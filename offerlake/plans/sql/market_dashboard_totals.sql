SELECT ['country_month', 'country', 'month', 'all'][grouping(country, month) + 1] AS level, country, month,
       count(*) AS offers, count(DISTINCT company) AS companies
FROM (SELECT location AS country, date_trunc('month', date)::DATE AS month, company FROM current_offers)
GROUP BY CUBE (country, month)
