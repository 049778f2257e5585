-- uses: landsat_fetch_plan
WITH wanted AS (
  SELECT search_id, satellite, order_dataset, display_id, entity_id || ':' || product_id AS item
  FROM landsat_fetch_plan JOIN landsat_id_fields USING (source_pos)
  LEFT JOIN landsat_available_products USING (entity_id)
  WHERE action IN ('fetch', 'same_entity', 'unavailable')
)
SELECT search_id, satellite, 'download-' || satellite AS label, order_dataset AS dataset,
       count(DISTINCT display_id) AS scene_count, count(DISTINCT item) AS product_count,
       string_agg(DISTINCT item, ',' ORDER BY item) AS products
FROM wanted GROUP BY ALL HAVING product_count > 0
