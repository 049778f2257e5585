-- uses: s2_versions, footprint_geometry
WITH scenes AS (
  SELECT scene_key, t[6] AS tile, t[5] AS ron, max(area) AS area
  FROM s2_versions JOIN footprint_geometry USING (source_pos) WHERE area >= 1e-9 GROUP BY ALL
)
SELECT tile, ron, count(*) AS scene_count, avg(area) AS mean_area,
       avg(area) / max(max(area)) OVER (PARTITION BY tile) AS mean_share
FROM scenes GROUP BY tile, ron
