-- uses: cdse_search, aoi_reproject, footprint_edges
WITH sides AS (
  SELECT *, lon AS xa, lat AS ya,
         coalesce(lead(lon) OVER ring, first(lon) OVER ring) AS xb,
         coalesce(lead(lat) OVER ring, first(lat) OVER ring) AS yb,
         (xb - xa) * (ya + yb - 2 * first(lat) OVER ring) / 2 AS strip
  FROM aoi_reproject
  WINDOW ring AS (PARTITION BY feature_id, polygon_no, ring_no ORDER BY vertex_no)
), turned AS (
  SELECT *, sign(sum(strip) OVER (PARTITION BY feature_id, polygon_no, ring_no))
            * if(ring_no = 0, 1, -1) AS turn
  FROM sides
), outline_edges AS (
  SELECT aoi_id, least(xa, xb) AS x0, greatest(xa, xb) AS x1, if(xa < xb, ya, yb) AS y0,
         (yb - ya) / (xb - xa) AS slope, turn * sign(xb - xa) AS top
  FROM turned WHERE xa <> xb
), results AS MATERIALIZED (
  SELECT search_id, source_pos, aoi_id, total
  FROM cdse_search JOIN searches USING (search_id)
  JOIN (SELECT aoi_id, sum(turn * strip) AS total FROM turned GROUP BY aoi_id) USING (aoi_id)
), strips AS (
  SELECT search_id, source_pos, e.top * f.top AS weight,
    greatest(e.x0, f.x0) AS lo, least(e.x1, f.x1) AS hi,
    e.y0 + e.slope * (lo - e.x0) AS e0, e.y0 + e.slope * (hi - e.x0) AS e1,
    f.y0 + f.slope * (lo - f.x0) AS f0, f.y0 + f.slope * (hi - f.x0) AS f1,
    e0 - f0 AS d0, e1 - f1 AS d1
  FROM results JOIN footprint_edges e USING (source_pos) JOIN outline_edges f USING (aoi_id)
), shared AS (
  SELECT search_id, source_pos, sum(weight * (hi - lo) / 4 * (e0 + e1 + f0 + f1
      - if(d0 * d1 >= 0, abs(d0) + abs(d1), (d0 * d0 + d1 * d1) / (abs(d0) + abs(d1)))))
    FILTER (lo < hi) AS area
  FROM strips GROUP BY search_id, source_pos
)
SELECT search_id, source_pos,
  CASE WHEN total < 1e-12 THEN NULL WHEN area / total >= 1e-6 THEN least(area / total, 1) ELSE 0 END
    AS covered_share
FROM results LEFT JOIN shared USING (search_id, source_pos)
