-- uses: aoi_bounds, tile_extents
WITH RECURSIVE points AS MATERIALIZED (
  SELECT aoi_id, (SELECT list(tile_id) FROM tile_extents
                  WHERE lon BETWEEN west AND east AND lat BETWEEN south AND north) AS tiles
  FROM aoi_reproject JOIN aoi_bounds USING (aoi_id) WHERE status = 'ok'
), picks (aoi_id, picked, new_points, points_left) AS (
  SELECT aoi_id, []::VARCHAR[], 0::BIGINT, count(*) FROM points GROUP BY aoi_id
  UNION ALL
  SELECT aoi_id, list_append(picked, tile_id), count(*), points_left - count(*)
  FROM picks JOIN (SELECT *, unnest(tiles) AS tile_id FROM points) USING (aoi_id)
  WHERE NOT list_has_any(tiles, picked)
  GROUP BY aoi_id, picked, points_left, tile_id
  QUALIFY row_number() OVER (PARTITION BY aoi_id ORDER BY count(*) DESC, tile_id) = 1
)
SELECT aoi_id, len(picked)::INT AS pick_no, picked[-1] AS tile_id, new_points, points_left
FROM picks WHERE len(picked) > 0
