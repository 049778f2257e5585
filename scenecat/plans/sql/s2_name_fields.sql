-- uses: product_paths
SELECT source_pos, t IS NOT NULL AS well_formed, t[1] AS mission, t[2] AS level,
       t[3] AS sensing_token, t[4] AS baseline, t[5] AS ron, t[6] AS tile,
       t[1] || '_' || t[2] || '_' || t[3] || '_' || t[5] || '_' || t[6] AS scene_key, rel_path
FROM (SELECT *, if(len(string_split(name, '_')) >= 6, string_split(name, '_'), NULL) AS t
      FROM cdse_products WHERE collection = 'SENTINEL-2')
JOIN product_paths USING (source_pos)
