-- uses: tile_extents
WITH pathrows AS (
  SELECT string_split(display_id, '_')[3] AS pathrow,
         min(xmin) AS x0, min(ymin) AS y0, max(xmax) AS x1, max(ymax) AS y1
  FROM landsat_scenes WHERE pathrow IS NOT NULL AND xmin + ymin + xmax + ymax IS NOT NULL
  GROUP BY pathrow
), shared AS (
  SELECT *,
    (least(x1, east) - greatest(x0, west)) * (least(y1, north) - greatest(y0, south)) AS area
  FROM tile_extents JOIN pathrows
    ON least(x1, east) > greatest(x0, west) AND least(y1, north) > greatest(y0, south)
)
SELECT tile_id, pathrow, area / ((east - west) * (north - south)) AS tile_share,
       area / ((x1 - x0) * (y1 - y0)) AS pathrow_share
FROM shared
