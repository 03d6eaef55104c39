SELECT line_no, description, stated_salary, capped_salary, salary
FROM mean_pairs
