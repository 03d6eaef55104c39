WITH weekly AS (
    SELECT tag, week, count(*) AS offers, count(*) / total AS share
    FROM (
        SELECT week, total, unnest(skills) AS tag
        FROM (
            SELECT date_trunc('week', date)::DATE AS week, skills, count(*) OVER (PARTITION BY week) AS total
            FROM current_offers
            WHERE date IS NOT NULL
        )
    )
    GROUP BY tag, week, total
)
SELECT now.tag, now.week, now.offers, now.share, coalesce(earlier.offers, 0) AS previous_offers,
       now.offers - previous_offers AS change
FROM weekly now
LEFT JOIN weekly earlier ON earlier.tag = now.tag AND earlier.week = now.week - 7
