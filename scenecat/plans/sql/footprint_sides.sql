-- uses: footprint_polygons
-- Every side from (xa, ya) to (xb, yb). Where turn is 1, the shape lies to the side's right.
WITH parts AS (
  SELECT source_pos, unnest(polygons) AS rings, unnest(range(len(polygons))) AS polygon_no
  FROM footprint_polygons
), outlines AS (
  SELECT source_pos, polygon_no, unnest(rings) AS ring, unnest(range(len(rings))) AS ring_no
  FROM parts
), ends AS (
  SELECT source_pos, polygon_no, ring_no, unnest(ring) AS a, unnest(ring[2:] || ring[1:1]) AS b
  FROM outlines
)
SELECT source_pos, polygon_no, a[1] AS xa, a[2] AS ya, b[1] AS xb, b[2] AS yb,
       sign(sum((b[1] - a[1]) * (a[2] + b[2])) OVER (PARTITION BY source_pos, polygon_no, ring_no))
         * if(ring_no = 0, 1, -1) AS turn
FROM ends
