-- uses: aoi_footprint_matches, aoi_scene_matches, level_1c_days
WITH views AS (
  SELECT aoi_id, day, true AS is_s2
  FROM aoi_footprint_matches JOIN level_1c_days USING (source_pos)
  WHERE clear AND aoi_id IS NOT NULL
  UNION ALL
  SELECT aoi_id, acquired, false FROM aoi_scene_matches WHERE cloud_cover >= 0 AND cloud_cover < 20
)
SELECT aoi_id, date_trunc('month', day)::DATE AS month_start,
       (count(DISTINCT day) FILTER (is_s2))::INT AS s2_days,
       (count(DISTINCT day) FILTER (NOT is_s2))::INT AS landsat_days,
       count(DISTINCT day)::INT AS any_days
FROM views GROUP BY aoi_id, month_start
