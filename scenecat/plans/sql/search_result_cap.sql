-- uses: cdse_hits, landsat_hits
SELECT search_id, source_pos, target,
       (row_number() OVER (request ORDER BY source_pos))::INT AS hit_no,
       greatest(count(*) OVER request - cap, 0) AS lost_count
FROM (SELECT search_id, source_pos, data_collection AS target, 1000 AS cap FROM cdse_hits
      UNION ALL SELECT search_id, source_pos, dataset, 10000 FROM landsat_hits)
WINDOW request AS (PARTITION BY search_id, target)
QUALIFY hit_no <= cap
