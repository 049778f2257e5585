-- uses: landsat_search, landsat_id_fields
SELECT search_id, count(display_id) AS scene_count, count(DISTINCT satellite) AS sensor_count,
       coalesce(string_agg(DISTINCT satellite, ',' ORDER BY satellite), '') AS sensors,
       count(DISTINCT pathrow) AS pathrow_count,
       coalesce(string_agg(DISTINCT pathrow, ',' ORDER BY pathrow), '') AS pathrows
FROM searches
LEFT JOIN landsat_search USING (search_id)
LEFT JOIN landsat_id_fields USING (source_pos)
WHERE service = 'm2m' GROUP BY search_id
