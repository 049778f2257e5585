-- uses: footprint_geometry
SELECT tile_id, min(xmin) AS west, min(ymin) AS south, max(xmax) AS east, max(ymax) AS north
FROM cdse_products JOIN footprint_geometry USING (source_pos)
WHERE readable AND tile_id IS NOT NULL GROUP BY tile_id
