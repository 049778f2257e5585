-- uses: harvested_items
SELECT search_id, source_pos, item_name AS display_id, item_id AS entity_id, target AS dataset
FROM harvested_items WHERE service = 'm2m' AND item_id IS NOT NULL AND item_name IS NOT NULL
