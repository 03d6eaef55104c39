SELECT fetch_day, avg(rating) AS avg_rating, max(rating) AS max_rating, min(rating) AS min_rating,
       count(rating) AS count_rating
FROM (SELECT fetch_day, CASE WHEN isfinite(average_rating) THEN average_rating END AS rating FROM offer_ratings)
GROUP BY fetch_day
