-- uses: cdse_offers
SELECT search_id, count(o.source_pos) AS offered,
       count(*) FILTER (cloud_cover < o.max_cc) AS after_cloud,
       count(*) FILTER (cloud_cover < o.max_cc AND on_tile) AS after_tiles
FROM searches s LEFT JOIN cdse_offers o USING (search_id)
WHERE s.service = 'cdse' GROUP BY search_id
