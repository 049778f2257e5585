-- uses: aoi_footprint_matches
SELECT aoi_id, collection, count(*) AS row_count, count(DISTINCT tile_id) AS tile_count,
       min(sensing_time) AS first_sensing, max(sensing_time) AS last_sensing
FROM aoi_footprint_matches JOIN cdse_products USING (source_pos)
WHERE aoi_id IS NOT NULL GROUP BY aoi_id, collection
