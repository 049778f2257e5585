-- uses: level_1c_days, footprint_geometry
WITH offers AS (
  SELECT *, day - day_offset AS acquired
  FROM (SELECT *, unnest(range(-3, 4))::INT AS day_offset FROM level_1c_days WHERE clear)
  JOIN footprint_geometry USING (source_pos)
)
SELECT l.source_pos AS landsat_pos, display_id, count(s.source_pos) OVER scene AS candidate_count,
       s.source_pos AS s2_pos, day_offset
FROM landsat_scenes l LEFT JOIN offers s ON s.acquired = l.acquired
  AND l.xmin <= s.xmax AND s.xmin <= l.xmax AND l.ymin <= s.ymax AND s.ymin <= l.ymax
WHERE l.cloud_cover >= 0 AND l.cloud_cover < 20 AND l.xmin + l.ymin + l.xmax + l.ymax IS NOT NULL
WINDOW scene AS (PARTITION BY l.source_pos)
QUALIFY row_number() OVER (scene ORDER BY abs(day_offset), s.cloud_cover, s.source_pos) = 1
