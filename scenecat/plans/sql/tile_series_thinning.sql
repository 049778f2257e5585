-- uses: level_1c_days
WITH RECURSIVE candidates AS MATERIALIZED (
  SELECT tile_id, day, first(source_pos ORDER BY cloud_cover, source_pos) AS source_pos
  FROM level_1c_days WHERE clear AND tile_id IS NOT NULL GROUP BY tile_id, day
), picks (tile_id, pick_no, day) AS (
  SELECT tile_id, 1, min(day) FROM candidates GROUP BY tile_id
  UNION ALL
  SELECT tile_id, pick_no + 1, min(c.day)
  FROM picks p JOIN candidates c USING (tile_id) WHERE c.day >= p.day + 10 GROUP BY tile_id, pick_no
)
SELECT tile_id, pick_no, day AS sensing_date, source_pos
FROM picks JOIN candidates USING (tile_id, day)
