-- uses: product_paths, landsat_scene_dedup, landsat_id_fields, landsat_ticket_match
-- Where the file for each archive path is fetched from.
SELECT rel_path, first(product_id ORDER BY modified_at DESC, source_pos DESC) AS source_ref
FROM product_paths JOIN cdse_products USING (source_pos) GROUP BY rel_path
UNION ALL
SELECT rel_path, first(url ORDER BY seen_at DESC, url DESC)
FROM landsat_scene_dedup s
JOIN landsat_id_fields ON source_pos = last_pos
JOIN landsat_ticket_match t ON t.entity_id = s.entity_id AND label = 'download-' || satellite
GROUP BY rel_path
