-- uses: level_1c_days
SELECT tile_id, max_cc, count(*) FILTER (cloud_cover < max_cc) AS row_count,
  count(DISTINCT day) FILTER (cloud_cover < max_cc) AS day_count,
  coalesce(sum(content_length) FILTER (cloud_cover < max_cc AND content_length > 0), 0)::BIGINT
    AS known_bytes
FROM (SELECT *, unnest(range(10, 101, 10))::INT AS max_cc FROM level_1c_days)
WHERE tile_id IS NOT NULL GROUP BY tile_id, max_cc
