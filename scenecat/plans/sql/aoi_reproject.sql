-- uses: aoi_polygons
-- The constants are Krüger's series for WGS84. Latitude is refined by fixed-point iteration.
WITH parts AS (
  SELECT feature_id, aoi_id, epsg,
         unnest(range(len(polygons))) AS polygon_no, unnest(polygons) AS rings
  FROM aoi_polygons WHERE supported
), outlines AS (
  SELECT * EXCLUDE (rings), unnest(range(len(rings))) AS ring_no, unnest(rings) AS ring FROM parts
), points AS (
  SELECT * EXCLUDE (ring), unnest(range(len(ring))) AS vertex_no, unnest(ring) AS p FROM outlines
), scaled AS (
  SELECT *, (p[2] - if(epsg > 32700, 1e7, 0)) / (0.9996e0 * 6367449.145823415e0) AS xi,
         (p[1] - 5e5) / (0.9996e0 * 6367449.145823415e0) AS eta, 0.08181919084262149e0 AS e,
         [8.377321640579486e-4, 5.905870152220203e-8, 1.673482665283997e-10, 2.1647980e-13] AS beta
  FROM points
), spherical AS (
  SELECT *,
    xi - list_sum([beta[j] * sin(2 * j * xi) * cosh(2 * j * eta) FOR j IN range(1, 5)]) AS u,
    eta - list_sum([beta[j] * cos(2 * j * xi) * sinh(2 * j * eta) FOR j IN range(1, 5)]) AS v
  FROM scaled
), converted AS (
  SELECT *, atanh(sin(u) / cosh(v)) AS psi,
    if(epsg = 3857, degrees(p[1] / 6378137), epsg % 100 * 6 - 183 + degrees(atan2(sinh(v), cos(u))))
      AS east
  FROM spherical
)
SELECT feature_id, polygon_no::INT AS polygon_no, ring_no::INT AS ring_no,
  vertex_no::INT AS vertex_no, aoi_id,
  CASE WHEN epsg = 4326 THEN p[1] WHEN abs(east) > 180 + 1e-9 THEN east - 360e0 * sign(east)
    ELSE east END AS lon,
  CASE epsg WHEN 4326 THEN p[2] WHEN 3857 THEN degrees(atan(sinh(p[2] / 6378137)))
    ELSE degrees(atan(sinh(
      list_reduce([psi FOR j IN range(8)], lambda q, start: start + e * atanh(e * tanh(q))))))
  END AS lat
FROM converted
