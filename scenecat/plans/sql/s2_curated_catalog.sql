-- uses: s2_latest_baseline, s2_covers
WITH superseded AS (
  SELECT v.source_pos, 'superseded' AS verdict, k.source_pos AS beaten_by
  FROM s2_versions v JOIN s2_latest_baseline k USING (scene_key)
  WHERE v.source_pos NOT IN (SELECT source_pos FROM s2_latest_baseline)
), redundant AS (
  SELECT loser, 'redundant', arg_min(winner, winner_rank)
  FROM s2_covers
  WHERE winner IN (SELECT source_pos FROM s2_latest_baseline)
    AND loser IN (SELECT source_pos FROM s2_latest_baseline)
  GROUP BY loser
)
SELECT source_pos, scene_key,
       if(scene_key IS NULL, 'malformed', coalesce(verdict, 'kept')) AS verdict, beaten_by
FROM cdse_products p
LEFT JOIN s2_versions USING (source_pos)
LEFT JOIN (FROM superseded UNION ALL FROM redundant) USING (source_pos)
WHERE p.product_type IN ('S2MSI1C', 'S2MSI2A')
