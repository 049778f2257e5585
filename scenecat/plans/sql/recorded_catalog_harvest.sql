-- uses: harvested_pages, harvested_items, search_rejects
WITH pages AS (
  SELECT search_id, count(items) AS good, count(*) AS asked,
         min(message) FILTER (items IS NULL) AS error
  FROM harvested_pages GROUP BY ALL
), found AS (
  SELECT search_id, count(DISTINCT if(service = 'cdse', item_id, item_name)) AS item_count
  FROM harvested_items GROUP BY ALL
)
SELECT search_id, service, coalesce(good, 0) AS page_count, coalesce(item_count, 0) AS item_count,
       good IS NOT DISTINCT FROM asked AS complete, error
FROM searches ANTI JOIN search_rejects USING (search_id)
LEFT JOIN pages USING (search_id) LEFT JOIN found USING (search_id)
