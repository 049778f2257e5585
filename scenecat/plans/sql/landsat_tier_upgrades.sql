WITH files AS (
  SELECT *, string_split(string_split(rel_path, '/')[-1], '_') AS t FROM archive_inventory
  WHERE starts_with(rel_path, 'Landsat/') AND ends_with(rel_path, '_RT.tar') AND len(t) >= 5
), finals AS (
  SELECT *, string_split(display_id, '_') AS u FROM landsat_scenes
  WHERE len(u) >= 5 AND u[-1] IN ('T1', 'T2')
), best AS (
  SELECT outdir, rel_path, display_id AS final_id,
         'Landsat/' || t[1] || '/' || t[3] || '/' || display_id || '.tar' AS final_path
  FROM files LEFT JOIN finals ON t[1] = u[1] AND t[3] = u[3] AND t[4] = u[4]
  QUALIFY row_number() OVER (PARTITION BY outdir, rel_path
                             ORDER BY u[-1], u[5] DESC, source_pos DESC) = 1
)
SELECT b.outdir, b.rel_path, final_id,
  CASE WHEN final_id IS NULL THEN 'wait' WHEN size_bytes > 0 THEN 'delete' ELSE 'upgrade' END
    AS action
FROM best b LEFT JOIN archive_inventory i ON i.outdir = b.outdir AND i.rel_path = final_path
