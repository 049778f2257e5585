-- uses: archive_superseded_files, landsat_tier_upgrades, s2_curated_catalog
-- uses: archive_reconciliation, path_sources, archive_transfer
WITH successors AS (
  SELECT outdir, old.rel_path, p.rel_path AS new_path
  FROM archive_superseded_files old
  JOIN s2_curated_catalog USING (scene_key) JOIN product_paths p USING (source_pos)
  WHERE verdict = 'kept'
  UNION
  SELECT outdir, old.rel_path, f.rel_path
  FROM landsat_tier_upgrades old
  JOIN landsat_scenes ON display_id = final_id JOIN landsat_id_fields f USING (source_pos)
), sourced AS (
  SELECT s.*, verdict IS NOT DISTINCT FROM 'ok' AS held, if(held, NULL, source_ref) AS source_ref
  FROM successors s
  LEFT JOIN archive_reconciliation r ON r.outdir = s.outdir AND r.rel_path = new_path
  LEFT JOIN path_sources p ON p.rel_path = new_path
), fetched AS (
  SELECT outdir, rel_path, new_path, source_ref,
    CASE WHEN held THEN 'held' WHEN source_ref IS NULL THEN 'no_ticket'
         ELSE coalesce(status, 'failed') END AS status,
    size_bytes AS new_bytes, sha256
  FROM sourced LEFT JOIN archive_transfer USING (source_ref)
)
SELECT *, bool_and(status IN ('held', 'saved')) OVER (PARTITION BY outdir, rel_path) AS retired
FROM fetched
