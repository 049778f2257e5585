-- uses: searches, s2_download, landsat_download
WITH items AS (
  SELECT search_id, source_pos, name AS item_name, action, status
  FROM cdse_search
  LEFT JOIN s2_fetch_plan USING (search_id, source_pos)
  LEFT JOIN s2_download USING (outdir, rel_path)
  UNION ALL
  SELECT search_id, source_pos, display_id, action, status
  FROM landsat_search
  LEFT JOIN landsat_fetch_plan USING (search_id, source_pos, display_id)
  LEFT JOIN landsat_download USING (outdir, rel_path)
)
SELECT request_id, service, source_pos, item_name, coalesce(action, 'listed') AS action,
       if(action = 'fetch', status, NULL) AS status
FROM items JOIN searches USING (search_id)
