-- uses: aoi_bounds, footprint_geometry
-- Each AOI (null for the whole world) and footprint that share a point. Sides are clipped to the
-- box after Liang and Barsky.
WITH boxes AS (
  SELECT aoi_id, xmin AS west, ymin AS south, xmax AS east, ymax AS north
  FROM aoi_bounds WHERE status = 'ok'
  UNION ALL SELECT NULL, -180, -90, 180, 90
), near AS (
  SELECT b.*, source_pos
  FROM boxes b JOIN footprint_geometry
    ON xmin <= east AND west <= xmax AND ymin <= north AND south <= ymax
), tested AS (
  SELECT aoi_id, source_pos, polygon_no,
    (xa <> xb OR xa BETWEEN west AND east) AND (ya <> yb OR ya BETWEEN south AND north)
      AND greatest(0, (if(xa < xb, west, east) - xa) / nullif(xb - xa, 0),
                      (if(ya < yb, south, north) - ya) / nullif(yb - ya, 0))
          <= least(1, (if(xa < xb, east, west) - xa) / nullif(xb - xa, 0),
                      (if(ya < yb, north, south) - ya) / nullif(yb - ya, 0)) AS enters_box,
    (xa > west) <> (xb > west) AND ya + (yb - ya) * (west - xa) / (xb - xa) > south AS above_corner
  FROM near JOIN footprint_sides USING (source_pos)
)
SELECT DISTINCT aoi_id, source_pos
FROM tested GROUP BY aoi_id, source_pos, polygon_no
HAVING bool_or(enters_box) OR count(*) FILTER (above_corner) % 2 = 1
