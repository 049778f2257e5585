-- uses: aoi_scene_matches
SELECT aoi_id, string_split(display_id, '_')[3] AS pathrow,
       count(DISTINCT display_id) AS scene_count,
       count(DISTINCT display_id) FILTER (covers) AS covering_count,
       min(acquired) AS first_acquired, max(acquired) AS last_acquired
FROM aoi_scene_matches WHERE pathrow IS NOT NULL GROUP BY aoi_id, pathrow
