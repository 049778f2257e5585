-- uses: s2_versions
SELECT source_pos, scene_key, name, count(*) OVER scene AS n_rows,
       row_number() OVER (scene ORDER BY name, source_pos) AS version_no
FROM s2_versions WINDOW scene AS (PARTITION BY scene_key)
QUALIFY n_rows > 1
