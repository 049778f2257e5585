-- uses: harvested_pages, sensor_datasets
-- The items of each search's good pages, numbered in the order of its requests.
WITH items AS (
  SELECT * EXCLUDE (items), unnest(items) AS item, unnest(range(len(items))) AS item_no
  FROM harvested_pages
  LEFT JOIN (SELECT DISTINCT dataset AS target, dataset_no FROM sensor_datasets) USING (target)
)
SELECT search_id, service, target, item ->> '$.GeoFootprint' AS footprint,
  item ->> if(service = 'cdse', '$.Name', '$.displayId') AS item_name,
  item ->> if(service = 'cdse', '$.Id', '$.entityId') AS item_id,
  row_number() OVER (ORDER BY search_id, dataset_no, tile, page_offset, item_no) AS source_pos
FROM items
