-- uses: footprint_sides
-- Areas are summed as decimals, so that equal shapes get exactly equal areas.
WITH measures AS (
  SELECT source_pos, sum((turn * (xb - xa) * (ya + yb) / 2)::DECIMAL(38, 20))::DOUBLE AS area,
         min(xa) AS xmin, min(ya) AS ymin, max(xa) AS xmax, max(ya) AS ymax
  FROM footprint_sides GROUP BY source_pos
)
SELECT source_pos, polygons IS NOT NULL AS readable, len(polygons)::INT AS polygon_count,
       list_sum([greatest(len(rings) - 1, 0) FOR rings IN polygons])::INT AS hole_count,
       len(flatten(flatten(polygons)))::INT AS vertex_count,
       if(area < 1e-9, 0, area) AS area, xmin, ymin, xmax, ymax
FROM cdse_products
LEFT JOIN footprint_polygons USING (source_pos)
LEFT JOIN measures USING (source_pos)
