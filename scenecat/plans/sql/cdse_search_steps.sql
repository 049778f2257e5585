-- uses: cdse_hits, s2_covers
-- Whether each Sentinel-2 hit is still there after the baseline, footprint and orbit step.
WITH by_baseline AS (
  SELECT h.*, v.scene_key, v.t[5] AS ron,
    NOT filter_baseline OR count(DISTINCT baseline) OVER scene = 1
      OR row_number() OVER (scene ORDER BY baseline DESC, source_pos DESC) = 1 AS after_baseline
  FROM cdse_hits h JOIN (SELECT source_pos, scene_key, baseline, t FROM s2_versions) v
    USING (source_pos)
  WHERE is_s2
  WINDOW scene AS (PARTITION BY search_id, scene_key)
), covered AS (
  SELECT DISTINCT search_id, loser AS source_pos, true AS covered
  FROM by_baseline JOIN s2_covers ON winner = source_pos
  WHERE after_baseline AND filter_date
)
SELECT *, after_baseline AND covered IS NULL AS after_footprint,
  coalesce(len(ron_list), 0) > 0 AS filter_orbit,
  after_footprint AND (NOT filter_orbit OR list_contains(ron_list, ron)) AS after_orbit
FROM by_baseline LEFT JOIN covered USING (search_id, source_pos)
