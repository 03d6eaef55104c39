SELECT fetch_day,
       row_number() OVER (PARTITION BY fetch_day ORDER BY rating DESC NULLS LAST, tconst NULLS LAST)::INT AS rank,
       tconst, rating AS average_rating
FROM (SELECT *, CASE WHEN isfinite(average_rating) THEN average_rating END AS rating FROM offer_ratings)
WHERE num_votes > 50000
QUALIFY rank <= 10
