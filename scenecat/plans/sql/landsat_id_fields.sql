-- uses: sensor_datasets
SELECT source_pos, t IS NOT NULL AS well_formed, t[1] AS satellite, t[3] AS pathrow, t[-1] AS tier,
       d.dataset AS order_dataset,
       'Landsat/' || t[1] || '/' || t[3] || '/' || display_id || '.tar' AS rel_path
FROM (SELECT *, string_split(display_id, '_') AS pieces, if(len(pieces) >= 3, pieces, NULL) AS t
      FROM landsat_scenes)
LEFT JOIN sensor_datasets d ON d.satellite = t[1]
