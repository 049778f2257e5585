-- uses: landsat_hits
WITH listed AS (
  SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY dataset_no, source_pos) AS hit_no
  FROM landsat_hits JOIN (SELECT DISTINCT dataset, dataset_no FROM sensor_datasets) USING (dataset)
)
SELECT search_id, display_id,
       arg_max(entity_id, hit_no) AS entity_id, arg_max(source_pos, hit_no) AS source_pos,
       row_number() OVER (PARTITION BY search_id ORDER BY min(hit_no)) - 1 AS position
FROM listed GROUP BY search_id, display_id
