-- uses: boxed_searches, aoi_footprint_matches
-- The products of each search's collection, area and time.
SELECT s.*, p.*, data_collection IN ('S2MSI1C', 'S2MSI2A') AS is_s2,
  data_collection LIKE 'LANDSAT%' OR coalesce(len(tile_list), 0) = 0
    OR list_bool_or([contains(name, entry) FOR entry IN tile_list]) AS on_tile
FROM boxed_searches s
JOIN aoi_footprint_matches m ON s.aoi_id IS NOT DISTINCT FROM m.aoi_id
JOIN cdse_products p ON p.source_pos = m.source_pos
WHERE service = 'cdse'
  AND epoch_us(sensing_time) > epoch_us(date_start) AND epoch_us(sensing_time) < epoch_us(date_end)
  AND data_collection = CASE
    WHEN data_collection IN ('LANDSAT-5', 'LANDSAT-7', 'LANDSAT-8-ESA') THEN collection
    WHEN data_collection IN ('S2MSI1C', 'S2MSI2A', 'SY_2_SYN___') THEN product_type
  END
