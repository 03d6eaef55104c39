-- The isotonic fit at a point is the greatest, over starts before it, of the least mean up to an end after it.
WITH commonest AS (
    SELECT term FROM term_counts JOIN mean_pairs USING (line_no) GROUP BY term ORDER BY sum(term_count) DESC, term LIMIT 1
),
steps AS (
    SELECT coalesce(term_count, 0)::INT AS term_count, count(*) AS pairs, sum(salary) AS total
    FROM mean_pairs
    LEFT JOIN (SELECT * FROM term_counts JOIN commonest USING (term)) USING (line_no)
    WHERE EXISTS (SELECT 1 FROM commonest)
    GROUP BY 1
),
spans AS (
    SELECT first.term_count AS first_count, last.term_count AS last_count, sum(step.total) / sum(step.pairs) AS mean
    FROM steps first
    JOIN steps last ON last.term_count >= first.term_count
    JOIN steps step ON step.term_count BETWEEN first.term_count AND last.term_count
    GROUP BY 1, 2
)
SELECT term_count, (SELECT term FROM commonest) AS term, pairs, total / pairs AS mean_salary, max(least_mean) AS fitted
FROM (
    SELECT term_count, pairs, total, first_count, min(mean) AS least_mean
    FROM steps JOIN spans ON term_count BETWEEN first_count AND last_count
    GROUP BY ALL
)
GROUP BY term_count, pairs, total
