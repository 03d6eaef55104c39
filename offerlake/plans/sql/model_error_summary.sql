SELECT model_name, count(prediction) AS pairs, sqrt(avg((prediction - salary) ** 2)) AS rmse,
       avg(prediction - salary) AS bias, min(prediction) AS min_prediction, max(prediction) AS max_prediction
FROM (SELECT DISTINCT model_name FROM validation_scores)
LEFT JOIN checked_pairs USING (model_name)
GROUP BY model_name
