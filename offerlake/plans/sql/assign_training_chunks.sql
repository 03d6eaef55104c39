SELECT line_no, place // 50 AS chunk, (place % 50)::INT AS position, count(*) OVER () // 50 AS chunk_count
FROM mean_pairs
QUALIFY chunk < chunk_count
