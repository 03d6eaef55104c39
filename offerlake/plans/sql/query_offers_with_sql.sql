SELECT feed, location, count(*) AS offers, count(DISTINCT company) AS companies,
       min(date) AS first_date, max(date) AS last_date
FROM all_offers
GROUP BY feed, location
