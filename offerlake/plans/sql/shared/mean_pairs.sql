-- Complete mean-salary records with their labels and their place in the file.
SELECT line_no, job_description AS description, thousands * 1000 AS stated_salary,
       least(stated_salary, 400000) AS capped_salary, greatest(capped_salary, 40000) AS salary,
       row_number() OVER (ORDER BY line_no) - 1 AS place
FROM (
    SELECT *, try_cast(trim(avg_salary, ' ') AS DOUBLE) AS thousands
    FROM salary_averages
    WHERE regexp_full_match(trim(avg_salary, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
)
WHERE job_description IS NOT NULL AND isfinite(thousands)
