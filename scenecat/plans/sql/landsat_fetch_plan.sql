-- uses: landsat_archive_checks, landsat_available_products
WITH screened AS (
  SELECT *, CASE WHEN rel_path IS NULL THEN 'malformed' WHEN held THEN 'held'
      WHEN NOT selected THEN 'filtered' WHEN order_dataset IS NULL THEN 'unknown_sensor'
      WHEN entity_id NOT IN (SELECT entity_id FROM landsat_available_products) THEN 'unavailable'
    END AS obstacle
  FROM landsat_archive_checks
)
SELECT search_id, display_id, entity_id, source_pos, outdir, rel_path,
       coalesce(obstacle, if(row_number() OVER entity = 1, 'fetch', 'same_entity')) AS action
FROM screened
WINDOW entity AS (PARTITION BY search_id, satellite, entity_id, obstacle ORDER BY position)
