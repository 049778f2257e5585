-- uses: cdse_search
SELECT search_id, coalesce(data_collection, 'S2MSI1C') AS data_collection,
       count(source_pos) AS product_count, count(DISTINCT tile) AS tile_count,
       coalesce(string_agg(DISTINCT tile, ',' ORDER BY tile), '') AS tiles
FROM searches LEFT JOIN cdse_search USING (search_id)
WHERE service = 'cdse' GROUP BY ALL
