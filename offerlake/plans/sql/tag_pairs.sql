WITH tagged AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS tag_offers
    FROM (SELECT feed, record_id, unnest(skills) AS tag FROM current_offers)
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS offers, a.tag_offers AS offers_a, b.tag_offers AS offers_b,
       count(*) * (SELECT count(*) FROM current_offers WHERE len(skills) > 0) / (a.tag_offers * b.tag_offers) AS lift
FROM tagged a
JOIN tagged b ON a.feed = b.feed AND a.record_id = b.record_id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.tag_offers, b.tag_offers
HAVING count(*) >= 2
