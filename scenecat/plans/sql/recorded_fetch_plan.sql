-- uses: harvested_products as cdse_products, harvested_products as cdse_hits
-- uses: harvested_scenes as landsat_scenes, harvested_scenes as landsat_hits
-- uses: s2_fetch_plan, landsat_fetch_plan, recorded_catalog_harvest
WITH results AS (
  SELECT r.search_id, name AS item_name, r.product_id AS item_id, rel_path, action
  FROM cdse_search r LEFT JOIN s2_fetch_plan USING (source_pos)
  UNION ALL
  SELECT r.search_id, r.display_id, r.entity_id, rel_path, action
  FROM landsat_search r LEFT JOIN landsat_fetch_plan USING (source_pos)
)
SELECT search_id, item_name, item_id, service, complete, rel_path,
       coalesce(action, 'listed') AS action
FROM results JOIN recorded_catalog_harvest USING (search_id)
