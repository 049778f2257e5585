-- uses: aoi_reproject
WITH statuses AS (
  SELECT aoi_id, count(polygons) AS feature_count,
    CASE WHEN count(polygons) = 0 THEN 'empty'
      WHEN bool_or(polygons IS NOT NULL AND NOT supported) THEN 'unsupported_crs'
      ELSE 'ok' END AS status
  FROM aoi_polygons GROUP BY aoi_id
), boxes AS (
  SELECT aoi_id, 'ok' AS status,
         min(lon) AS xmin, min(lat) AS ymin, max(lon) AS xmax, max(lat) AS ymax
  FROM aoi_reproject GROUP BY aoi_id
)
SELECT aoi_id, status, feature_count, xmin, ymin, xmax, ymax,
  'POLYGON ((' || xmin || ' ' || ymin || ', ' || xmax || ' ' || ymin || ', ' || xmax || ' ' || ymax
    || ', ' || xmin || ' ' || ymax || ', ' || xmin || ' ' || ymin || '))' AS wkt
FROM statuses LEFT JOIN boxes USING (aoi_id, status)
