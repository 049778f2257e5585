-- uses: product_paths, landsat_id_fields
WITH expected AS (
  SELECT rel_path, list(content_length) FILTER (content_length > 0) AS sizes
  FROM (SELECT rel_path, content_length FROM product_paths
        UNION ALL SELECT rel_path, NULL FROM landsat_id_fields)
  GROUP BY rel_path
), homes AS (
  SELECT string_split(rel_path, '/')[-1] AS file_name, min(rel_path) AS home
  FROM expected GROUP BY file_name
)
SELECT outdir, i.rel_path,
  CASE WHEN e.rel_path IS NULL THEN if(home IS NULL, 'unknown', 'misplaced')
    WHEN size_bytes = 0 THEN 'empty'
    WHEN NOT list_contains(sizes, size_bytes) THEN 'wrong_size' ELSE 'ok' END AS verdict,
  if(e.rel_path IS NULL, home, NULL) AS proper_path
FROM archive_inventory i
LEFT JOIN expected e ON e.rel_path = i.rel_path
LEFT JOIN homes ON file_name = string_split(i.rel_path, '/')[-1]
