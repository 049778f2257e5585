-- uses: s2_fetch_plan, archive_transfer
SELECT outdir, rel_path, product_id, coalesce(status, 'failed') AS status,
       coalesce(tries, 0) AS tries, size_bytes, sha256
FROM (SELECT outdir, rel_path, arg_min(product_id, source_pos) AS product_id
      FROM s2_fetch_plan WHERE action = 'fetch' GROUP BY outdir, rel_path)
LEFT JOIN archive_transfer ON source_ref = product_id
