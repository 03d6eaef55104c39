SELECT line_no, term, term_std, CASE WHEN term_std = 0 THEN 0 ELSE term_count / term_std END AS scaled
FROM term_counts
JOIN (
    SELECT term, CASE WHEN n = 1 THEN 0 ELSE sqrt((n * squares - total * total) / (n * (n - 1))) END AS term_std
    FROM (
        SELECT term, sum(term_count) AS total, sum(term_count * term_count) AS squares,
               (SELECT count(words) FROM tokenized) AS n
        FROM term_counts JOIN vocabulary USING (term)
        GROUP BY term
    )
) USING (term)
