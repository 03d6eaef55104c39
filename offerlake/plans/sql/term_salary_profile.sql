SELECT term, count(*) AS pairs, avg(salary) AS mean_salary,
       ((SELECT sum(salary) FROM mean_pairs) - sum(salary)) / nullif((SELECT count(*) FROM mean_pairs) - count(*), 0) AS mean_without,
       avg(salary) / (((SELECT sum(salary) FROM mean_pairs) - sum(salary)) / nullif((SELECT count(*) FROM mean_pairs) - count(*), 0)) AS ratio
FROM term_counts JOIN mean_pairs USING (line_no)
WHERE term <> ''
GROUP BY term
