SELECT country, row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, tag)::INT AS rank, tag,
       count(*) AS offers, count(*) / total AS share
FROM (
    SELECT country, total, unnest(skills) AS tag
    FROM (SELECT location AS country, skills, count(*) OVER (PARTITION BY location) AS total FROM current_offers)
)
GROUP BY country, tag, total
QUALIFY rank <= 10
