-- The scores in which both numbers are finite, with the salary capped.
SELECT model_name, scored_at, least(salary, 400000) AS salary, prediction
FROM validation_scores
WHERE isfinite(salary) AND isfinite(prediction)
