SELECT line_no, (SELECT count(*) FROM vocabulary)::INT AS vector_size,
       coalesce(indexes, []) AS term_indexes, coalesce(counts, []) AS term_counts
FROM tokenized
LEFT JOIN (
    SELECT line_no, list(term_index ORDER BY term_index) AS indexes, list(term_count::INT ORDER BY term_index) AS counts
    FROM term_counts JOIN vocabulary USING (term)
    GROUP BY line_no
) USING (line_no)
WHERE words IS NOT NULL
