-- uses: cdse_search_steps
SELECT *, string_split(name, '_')[6] AS tile
FROM (SELECT search_id, source_pos, product_id, name FROM cdse_search_steps WHERE after_orbit
      UNION ALL
      SELECT search_id, source_pos, product_id, name FROM cdse_hits WHERE NOT is_s2)
