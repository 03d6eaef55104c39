SELECT model_name, bin::INT AS bin, lo + (bin - 1) * (hi - lo) / 20 AS bin_lo, lo + bin * (hi - lo) / 20 AS bin_hi,
       count(*) FILTER (bin = CASE WHEN lo = hi THEN 1 ELSE least(20, 1 + floor(20 * (prediction - lo) / (hi - lo))) END) AS n
FROM (
    SELECT *, unnest(range(1, 21)) AS bin
    FROM (
        SELECT model_name, prediction, min(prediction) OVER model AS lo, max(prediction) OVER model AS hi
        FROM validation_scores
        WHERE isfinite(prediction)
        WINDOW model AS (PARTITION BY model_name)
    )
)
GROUP BY model_name, bin, lo, hi
