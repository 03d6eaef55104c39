SELECT line_no, description, (sal_low + sal_high) / 2 AS salary
FROM salary_ranges
WHERE description IS NOT NULL AND isfinite(sal_low) AND isfinite(sal_high)
