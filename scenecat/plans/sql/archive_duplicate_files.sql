SELECT string_split(rel_path, '/')[-1] AS file_name, size_bytes, count(*) AS copies,
       count(DISTINCT outdir) AS archive_count, size_bytes * (count(*) - 1) AS spare_bytes,
       min(outdir) AS keep_outdir, first(rel_path ORDER BY outdir, rel_path) AS keep_rel_path
FROM archive_inventory WHERE size_bytes > 0 GROUP BY file_name, size_bytes HAVING copies > 1
