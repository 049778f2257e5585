-- uses: level_1c_days
WITH gaps AS (
  SELECT tile_id, day AS clear_before,
         lead(day) OVER (PARTITION BY tile_id ORDER BY day) AS clear_after
  FROM (SELECT DISTINCT tile_id, day FROM level_1c_days WHERE clear AND tile_id IS NOT NULL)
)
SELECT *, (clear_after - clear_before)::INT AS gap_days,
       (SELECT count(DISTINCT day) FROM level_1c_days d
        WHERE d.tile_id = g.tile_id AND day > clear_before AND day < clear_after)::INT
         AS cloudy_days
FROM gaps g WHERE clear_after - clear_before > 30
