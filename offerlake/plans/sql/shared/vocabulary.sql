-- The most frequent terms, in order.
SELECT term, (row_number() OVER (ORDER BY sum(term_count) DESC, term) - 1)::INT AS term_index,
       sum(term_count)::BIGINT AS total_count, count(*) AS doc_count
FROM term_counts
GROUP BY term
QUALIFY term_index < 262144
