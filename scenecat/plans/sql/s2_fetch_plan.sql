-- uses: cdse_search, product_paths
SELECT search_id, source_pos, product_id, outdir, rel_path,
  CASE WHEN rel_path IS NULL THEN 'malformed' WHEN size_bytes > 0 THEN 'held' ELSE 'fetch' END
    AS action
FROM cdse_search JOIN searches USING (search_id) JOIN product_paths USING (source_pos)
LEFT JOIN archive_inventory USING (outdir, rel_path)
WHERE outdir IS NOT NULL
