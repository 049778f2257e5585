-- uses: archive_reconciliation, path_sources, archive_transfer
SELECT outdir, rel_path, i.size_bytes AS old_bytes, source_ref,
       if(source_ref IS NULL, 'no_ticket', coalesce(status, 'failed')) AS status,
       t.size_bytes AS new_bytes, sha256
FROM archive_reconciliation
JOIN archive_inventory i USING (outdir, rel_path)
LEFT JOIN path_sources USING (rel_path)
LEFT JOIN archive_transfer t USING (source_ref)
WHERE verdict IN ('empty', 'wrong_size')
