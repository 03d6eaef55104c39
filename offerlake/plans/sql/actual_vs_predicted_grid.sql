SELECT model_name, least(24, floor(salary / 10000))::INT AS salary_cell,
       least(24, floor(prediction / 10000))::INT AS prediction_cell, count(*) AS pairs,
       count(*) FILTER (prediction > salary) AS above, avg(salary - prediction) AS mean_residual
FROM validation_scores
WHERE salary BETWEEN 0 AND 250000 AND prediction BETWEEN 0 AND 250000
GROUP BY ALL
