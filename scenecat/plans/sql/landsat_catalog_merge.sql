-- uses: landsat_catalog_ingest
WITH listings AS (
  FROM landsat_scenes
  UNION ALL BY NAME
  SELECT i.*, received_at FROM landsat_catalog_ingest i JOIN response_documents USING (response_id)
)
SELECT display_id, entity_id, dataset, acquired, cloud_cover,
  CASE WHEN response_id IS NULL THEN 'kept' WHEN count(source_pos) OVER scene > 0 THEN 'updated'
    ELSE 'inserted' END AS change
FROM listings
WINDOW scene AS (PARTITION BY display_id)
QUALIFY row_number() OVER (scene ORDER BY received_at DESC NULLS LAST, response_id DESC,
                           item_no DESC, source_pos DESC) = 1
