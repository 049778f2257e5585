-- uses: cdse_catalog_ingest
WITH versions AS (
  FROM cdse_products
  UNION ALL BY NAME
  SELECT i.*, received_at FROM cdse_catalog_ingest i JOIN response_documents USING (response_id)
)
SELECT product_id, name, product_type, cloud_cover, sensing_time, modified_at, content_length,
  CASE WHEN response_id IS NULL THEN 'kept' WHEN count(source_pos) OVER product > 0 THEN 'updated'
    ELSE 'inserted' END AS change
FROM versions
WINDOW product AS (PARTITION BY product_id)
QUALIFY row_number() OVER (product ORDER BY modified_at DESC, received_at DESC NULLS LAST,
                           response_id DESC, item_no DESC, source_pos DESC) = 1
