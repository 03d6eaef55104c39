WITH hits AS (
    SELECT feed, record_id, name, word, count(*) AS occurrences, count(*) OVER (PARTITION BY word) AS holders
    FROM (SELECT *, unnest(regexp_extract_all(lower(description), '[^\s\x0B]+')) AS word FROM current_offers)
    WHERE word IN ('statistics', 'forecasting', 'ml')
    GROUP BY feed, record_id, name, word
),
scored AS (
    SELECT feed, record_id, name, count(*)::INT AS matched,
           sum(occurrences * ln(((SELECT count(description) FROM current_offers) + 1) / (holders + 1))) AS score
    FROM hits
    GROUP BY feed, record_id, name
)
SELECT row_number() OVER (ORDER BY round(score, 6) DESC, feed, record_id)::INT AS rank, *
FROM scored
QUALIFY rank <= 100
