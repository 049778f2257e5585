-- uses: s2_versions
WITH scenes AS (
  SELECT product_type, date_trunc('month', timezone('UTC', min(sensing_time)))::DATE AS month_start,
         (epoch_us(min(published_at)) - epoch_us(min(sensing_time))) / 1e6 AS latency
  FROM s2_versions WHERE published_at IS NOT NULL GROUP BY scene_key, product_type
)
SELECT product_type, month_start, count(*) AS scene_count,
       list(latency ORDER BY latency)[(count(*) + 1) // 2] AS p50_seconds,
       list(latency ORDER BY latency)[(95 * count(*) + 99) // 100] AS p95_seconds,
       max(latency) AS max_seconds
FROM scenes GROUP BY product_type, month_start
