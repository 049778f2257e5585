-- uses: landsat_fetch_plan, landsat_ticket_match, archive_transfer
WITH wanted AS (
  SELECT outdir, rel_path, 'download-' || split_part(display_id, '_', 1) AS label,
         arg_max(entity_id, source_pos) AS entity_id
  FROM landsat_fetch_plan WHERE action = 'fetch' GROUP BY ALL
), ticketed AS (
  SELECT outdir, rel_path, entity_id, url
  FROM wanted LEFT JOIN landsat_ticket_match USING (label, entity_id)
  QUALIFY row_number() OVER (PARTITION BY outdir, rel_path ORDER BY seen_at DESC, url DESC) = 1
)
SELECT ticketed.*, if(url IS NULL, 'no_ticket', coalesce(status, 'failed')) AS status,
       size_bytes, sha256
FROM ticketed LEFT JOIN archive_transfer ON source_ref = url
