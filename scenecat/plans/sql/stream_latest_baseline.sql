-- uses: s2_versions
SELECT scene_key, baseline, source_pos, product_id, count(*) OVER scene AS n_rows,
       count(DISTINCT baseline) OVER scene AS n_baselines
FROM s2_versions WINDOW scene AS (PARTITION BY scene_key)
QUALIFY row_number() OVER (scene ORDER BY baseline DESC, source_pos DESC) = 1
