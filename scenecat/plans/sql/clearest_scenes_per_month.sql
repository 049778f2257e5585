-- uses: s2_curated_catalog
SELECT string_split(name, '_')[6] AS tile, product_type,
       date_trunc('month', timezone('UTC', sensing_time))::DATE AS month_start,
       (row_number() OVER (PARTITION BY tile, product_type, month_start
                           ORDER BY cloud_cover, sensing_time, source_pos))::INT AS pick_no,
       source_pos, name, cloud_cover
FROM s2_curated_catalog JOIN cdse_products USING (source_pos)
WHERE verdict = 'kept' AND cloud_cover >= 0 AND cloud_cover < 90
QUALIFY pick_no <= 3
