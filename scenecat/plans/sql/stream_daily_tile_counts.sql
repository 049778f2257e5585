SELECT tile_id, timezone('UTC', sensing_time)::DATE AS sensing_date, count(*) AS listing_count,
       count(DISTINCT product_id) AS product_count,
       min(cloud_cover) FILTER (cloud_cover BETWEEN 0 AND 100) AS min_cloud
FROM cdse_products
WHERE product_type IN ('S2MSI1C', 'S2MSI2A') AND tile_id IS NOT NULL GROUP BY ALL
