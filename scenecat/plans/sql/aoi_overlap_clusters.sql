-- uses: aoi_bounds
WITH RECURSIVE links AS MATERIALIZED (
  SELECT a.aoi_id AS one, b.aoi_id AS other FROM aoi_bounds a JOIN aoi_bounds b
    ON a.xmin <= b.xmax AND b.xmin <= a.xmax AND a.ymin <= b.ymax AND b.ymin <= a.ymax
), reached (aoi_id, origin) AS (
  SELECT one, one FROM links GROUP BY one HAVING one = min(other)
  UNION SELECT other, origin FROM reached JOIN links ON one = aoi_id
)
SELECT aoi_id, cluster_id, count(*) OVER members AS cluster_size,
       min(xmin) OVER members AS xmin, min(ymin) OVER members AS ymin,
       max(xmax) OVER members AS xmax, max(ymax) OVER members AS ymax
FROM (SELECT aoi_id, min(origin) AS cluster_id FROM reached GROUP BY aoi_id)
JOIN aoi_bounds USING (aoi_id)
WINDOW members AS (PARTITION BY cluster_id)
