-- uses: pending_downloads
SELECT p.outdir, p.rel_path, first(i.outdir ORDER BY size_bytes DESC, i.outdir) AS from_outdir,
       max(size_bytes) AS size_bytes, count(DISTINCT search_id) AS search_count
FROM pending_downloads p
JOIN archive_inventory i ON i.rel_path = p.rel_path AND i.outdir <> p.outdir AND size_bytes > 0
GROUP BY p.outdir, p.rel_path
