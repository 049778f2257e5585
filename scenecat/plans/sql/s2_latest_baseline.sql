-- uses: s2_versions
SELECT source_pos, product_id, scene_key, baseline
FROM s2_versions
QUALIFY count(DISTINCT baseline) OVER (PARTITION BY scene_key) = 1
     OR row_number() OVER (PARTITION BY scene_key ORDER BY baseline DESC, source_pos DESC) = 1
