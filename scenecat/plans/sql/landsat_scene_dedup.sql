WITH spans AS (
  SELECT display_id, min(source_pos) AS first_pos, max(source_pos) AS last_pos, count(*) AS listings
  FROM landsat_scenes GROUP BY display_id
)
SELECT spans.display_id, entity_id, dataset, acquired, cloud_cover, first_pos, last_pos, listings,
       row_number() OVER (ORDER BY first_pos) - 1 AS position
FROM spans JOIN landsat_scenes ON source_pos = last_pos
