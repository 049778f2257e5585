WITH listed AS (
  SELECT name AS mirrored, NULL AS original, string_split(name, '_') AS t FROM cdse_products
  WHERE collection IN ('LANDSAT-5', 'LANDSAT-7', 'LANDSAT-8-ESA')
  UNION ALL SELECT NULL, display_id, string_split(display_id, '_') FROM landsat_scenes
)
SELECT t[1] AS satellite, t[3] AS pathrow, t[4] AS date_token,
  CASE WHEN count(original) = 0 THEN 'cdse_only' WHEN count(mirrored) = 0 THEN 'm2m_only'
    ELSE 'both' END AS presence,
  count(DISTINCT mirrored) AS cdse_count, count(DISTINCT original) AS m2m_count,
  list_has_any(list(mirrored), list(original)) AS same_version
FROM listed WHERE len(t) >= 4 GROUP BY ALL
