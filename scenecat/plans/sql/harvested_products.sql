-- uses: harvested_items, boxed_searches
-- Each Sentinel-catalog search's last listing of each product.
SELECT s.*, source_pos, item_id AS product_id, item_name AS name, footprint,
       target AS product_type, target IN ('S2MSI1C', 'S2MSI2A') AS is_s2, NULL AS content_length
FROM harvested_items JOIN boxed_searches s USING (search_id, service)
WHERE service = 'cdse' AND item_id IS NOT NULL AND item_name IS NOT NULL
QUALIFY source_pos = max(source_pos) OVER (PARTITION BY search_id, item_id)
