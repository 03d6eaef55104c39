WITH known AS (
    SELECT DISTINCT unnest(regexp_extract_all(lower(description), '[^\s\x0B]+')) AS term, true AS is_known
    FROM mean_pairs
),
used AS (
    SELECT feed, fetch_day, unnest(regexp_extract_all(lower(description), '[^\s\x0B]+')) AS term
    FROM all_offers
)
SELECT feed, fetch_day, count(term) AS tokens, count(term) FILTER (is_known IS NULL) AS unknown_tokens,
       count(DISTINCT term) FILTER (is_known IS NULL) AS unknown_terms,
       unknown_tokens / nullif(tokens, 0) AS unknown_share
FROM (SELECT DISTINCT feed, fetch_day FROM all_offers)
LEFT JOIN used USING (feed, fetch_day)
LEFT JOIN known USING (term)
GROUP BY feed, fetch_day
