-- uses: cdse_search
SELECT search_id, source_pos, r.name, row_number() OVER (PARTITION BY search_id ORDER BY
    CASE WHEN filter_date THEN r.name WHEN filter_baseline THEN scene_key END, source_pos
  ) - 1 AS position
FROM cdse_search r LEFT JOIN cdse_search_steps USING (search_id, source_pos)
