-- uses: footprint_geometry
WITH RECURSIVE clear AS MATERIALIZED (
  SELECT * FROM cdse_products JOIN footprint_geometry USING (source_pos)
  WHERE product_type IN ('S2MSI1C', 'S2MSI2A')
    AND cloud_cover >= 0 AND cloud_cover < 20 AND readable
), links AS MATERIALIZED (
  SELECT a.source_pos AS one, b.source_pos AS other
  FROM clear a JOIN clear b USING (product_type, sensing_time)
  WHERE a.xmin <= b.xmax AND b.xmin <= a.xmax AND a.ymin <= b.ymax AND b.ymin <= a.ymax
), reached (source_pos, origin) AS (
  SELECT one, one FROM links GROUP BY one HAVING one = min(other)
  UNION SELECT other, origin FROM reached JOIN links ON one = source_pos
)
SELECT source_pos, mosaic_id, count(*) OVER mosaic AS row_count,
       count(DISTINCT tile_id) OVER mosaic AS tile_count
FROM (SELECT source_pos, min(origin) AS mosaic_id FROM reached GROUP BY source_pos)
JOIN clear USING (source_pos)
WINDOW mosaic AS (PARTITION BY mosaic_id)
