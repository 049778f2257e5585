-- uses: s2_versions, footprint_geometry, footprint_edges
-- The intersection is the signed sum, over pairs of edges, of the area beneath the lower one.
WITH shapes AS (
  SELECT source_pos, scene_key, area, ymin
  FROM s2_versions JOIN footprint_geometry USING (source_pos) WHERE area >= 1e-9
), pairs AS (
  SELECT a.source_pos AS pos_a, b.source_pos AS pos_b, a.scene_key,
         a.area AS area_a, b.area AS area_b, a.ymin AS base
  FROM shapes a JOIN shapes b ON a.scene_key = b.scene_key AND a.source_pos < b.source_pos
), strips AS (
  SELECT pos_a, pos_b, e.top * f.top AS weight, greatest(e.x0, f.x0) AS lo, least(e.x1, f.x1) AS hi,
    e.y0 - base + e.slope * (lo - e.x0) AS e0, e.y0 - base + e.slope * (hi - e.x0) AS e1,
    f.y0 - base + f.slope * (lo - f.x0) AS f0, f.y0 - base + f.slope * (hi - f.x0) AS f1,
    e0 - f0 AS d0, e1 - f1 AS d1
  FROM pairs JOIN footprint_edges e ON e.source_pos = pos_a
             JOIN footprint_edges f ON f.source_pos = pos_b
), shared AS (
  SELECT pos_a, pos_b, sum(weight * (hi - lo) / 4 * (e0 + e1 + f0 + f1
      - if(d0 * d1 >= 0, abs(d0) + abs(d1), (d0 * d0 + d1 * d1) / (abs(d0) + abs(d1)))))
    FILTER (lo < hi) AS area
  FROM strips GROUP BY pos_a, pos_b
), shares AS (
  SELECT *, coalesce(area, 0) / least(area_a, area_b) AS share
  FROM pairs LEFT JOIN shared USING (pos_a, pos_b)
)
SELECT pos_a, pos_b, scene_key, area_a, area_b, if(share < 1e-6, 0, least(share, 1)) AS overlap
FROM shares
