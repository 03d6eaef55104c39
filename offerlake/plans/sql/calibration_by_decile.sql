SELECT model_name, (1 + 10 * place // size)::INT AS decile, count(*) AS pairs, avg(prediction) AS mean_prediction,
       avg(salary) AS mean_salary, sqrt(avg((prediction - salary) ** 2)) AS rmse
FROM (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY prediction, salary) - 1 AS place,
           count(*) OVER (PARTITION BY model_name) AS size
    FROM checked_pairs
)
GROUP BY ALL
