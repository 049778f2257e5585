-- uses: landsat_ticket_match, landsat_scene_dedup, landsat_id_fields
WITH candidates AS (
  SELECT entity_id, 'download-' || satellite AS label, display_id, rel_path, first_pos
  FROM landsat_scene_dedup JOIN landsat_id_fields ON source_pos = last_pos
)
SELECT order_id, download_id, display_id IS NOT NULL AS matched, display_id, rel_path
FROM landsat_ticket_match LEFT JOIN candidates USING (entity_id, label)
QUALIFY row_number() OVER (PARTITION BY order_id, download_id ORDER BY first_pos) = 1
