WITH products AS (
  SELECT *, timezone('UTC', sensing_time)::DATE AS day FROM cdse_products
  WHERE product_type IN ('S2MSI1C', 'S2MSI2A') AND tile_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY modified_at DESC, source_pos DESC) = 1
)
SELECT tile_id, product_type, date_trunc('month', day)::DATE AS month_start,
       count(*) AS product_count, count(DISTINCT sensing_time) AS overpass_count,
       (count(DISTINCT day) FILTER (cloud_cover >= 0 AND cloud_cover < 20))::INT AS clear_days,
       avg(cloud_cover) FILTER (cloud_cover BETWEEN 0 AND 100) AS mean_cloud,
       coalesce(sum(content_length) FILTER (content_length > 0), 0)::BIGINT AS known_bytes
FROM products GROUP BY ALL
