-- uses: s2_latest_baseline
WITH files AS (
  SELECT *, concat_ws('_', t[1], t[2], t[3], t[5], t[6]) AS scene_key, t[4] AS held_baseline
  FROM (SELECT *, string_split(rel_path, '/') AS segment, string_split(segment[3], '_') AS t
        FROM archive_inventory)
  WHERE len(segment) = 3 AND segment[1] = 'Sentinel2' AND rel_path LIKE '%.zip' AND len(t) >= 7
)
SELECT outdir, rel_path, scene_key, held_baseline, baseline AS newest_baseline, size_bytes,
  CASE WHEN EXISTS (SELECT 1 FROM files g WHERE g.outdir = f.outdir AND g.scene_key = f.scene_key
                    AND g.held_baseline = baseline AND g.size_bytes > 0)
    THEN 'delete' ELSE 'upgrade' END AS action
FROM files f JOIN (SELECT DISTINCT scene_key, baseline FROM s2_latest_baseline) USING (scene_key)
WHERE held_baseline < baseline
