-- uses: cdse_catalog_ingest
SELECT product_id, response_id, name, product_type, cloud_cover, sensing_time, modified_at
FROM cdse_catalog_ingest JOIN response_documents USING (response_id)
QUALIFY row_number() OVER (PARTITION BY product_id
  ORDER BY modified_at DESC, received_at DESC, response_id DESC, item_no DESC) = 1
