-- uses: s2_baseline_conflicts, s2_latest_baseline, footprint_geometry, footprint_edges
-- The union is summed over vertical slabs, cut wherever an edge ends or two edges cross.
WITH lines AS MATERIALIZED (
  SELECT scene_key, x0, x1, y0, slope, sum(top) AS top
  FROM s2_baseline_conflicts JOIN s2_versions USING (scene_key)
  JOIN footprint_edges USING (source_pos) GROUP BY ALL
), cuts AS (
  SELECT scene_key, unnest([x0, x1]) AS x FROM lines
  UNION
  SELECT scene_key,
         e.x0 + (f.y0 + f.slope * (e.x0 - f.x0) - e.y0) / nullif(e.slope - f.slope, 0) AS x
  FROM lines e JOIN lines f USING (scene_key)
  WHERE x > greatest(e.x0, f.x0) AND x < least(e.x1, f.x1)
), slabs AS (
  SELECT scene_key, x AS lo, lead(x) OVER (PARTITION BY scene_key ORDER BY x) AS hi FROM cuts
), levels AS (
  SELECT scene_key, lo, hi, y0 + slope * ((lo + hi) / 2 - x0) AS y, sum(-top) AS entering
  FROM slabs JOIN lines USING (scene_key) WHERE x0 <= lo AND hi <= x1 GROUP BY ALL
), layers AS (
  SELECT scene_key, (hi - lo) * (lead(y) OVER up - y) AS area, sum(entering) OVER up AS depth
  FROM levels WINDOW up AS (PARTITION BY scene_key, lo ORDER BY y)
), unions AS (
  SELECT scene_key, sum(area) AS union_area FROM layers WHERE depth > 0 GROUP BY scene_key
)
SELECT scene_key, source_pos AS kept_pos, union_area,
       (union_area - coalesce(area, 0)) / union_area AS lost_share
FROM unions JOIN s2_latest_baseline USING (scene_key) JOIN footprint_geometry USING (source_pos)
WHERE union_area >= 1e-9 AND lost_share > 0.05
