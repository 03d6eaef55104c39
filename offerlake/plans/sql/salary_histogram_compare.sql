SELECT model_name, bin::INT AS bin, lo + (bin - 1) * (hi - lo) / 20 AS bin_lo,
       count(*) FILTER (bin = predicted_bin) AS predicted,
       count(*) FILTER (bin = actual_bin AND salary BETWEEN lo AND hi) AS actual
FROM (
    SELECT *, unnest(range(1, 21)) AS bin,
           CASE WHEN lo = hi THEN 1 ELSE least(20, 1 + floor(20 * (prediction - lo) / (hi - lo))) END AS predicted_bin,
           CASE WHEN lo = hi THEN 1 ELSE least(20, 1 + floor(20 * (salary - lo) / (hi - lo))) END AS actual_bin
    FROM (
        SELECT *, min(prediction) OVER model AS lo, max(prediction) OVER model AS hi
        FROM checked_pairs
        WINDOW model AS (PARTITION BY model_name)
    )
)
GROUP BY model_name, bin, lo, hi
