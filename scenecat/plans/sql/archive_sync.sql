-- uses: s2_download, landsat_download
WITH saved AS (
  SELECT outdir, rel_path, size_bytes AS new_size FROM s2_download WHERE status = 'saved'
  UNION ALL SELECT outdir, rel_path, size_bytes FROM landsat_download WHERE status = 'saved'
)
SELECT outdir, rel_path, coalesce(new_size, i.size_bytes) AS size_bytes,
  CASE WHEN new_size IS NULL THEN 'unchanged' WHEN i.size_bytes IS NULL THEN 'added'
    ELSE 'replaced' END AS change
FROM archive_inventory i FULL JOIN saved USING (outdir, rel_path)
