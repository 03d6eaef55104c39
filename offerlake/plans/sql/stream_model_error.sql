SELECT model_name, make_timestamp(epoch_us(scored_at))::DATE AS day, count(*) AS pairs,
       sqrt(avg((prediction - salary) ** 2)) AS rmse, avg(prediction - salary) AS bias
FROM checked_pairs
GROUP BY ALL
