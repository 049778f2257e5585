-- uses: s2_versions
WITH arrivals AS (
  SELECT scene_key, baseline, min(published_at) AS arrival
  FROM s2_versions WHERE published_at IS NOT NULL GROUP BY ALL
)
SELECT a.scene_key, a.baseline, a.arrival AS valid_from, min(higher.arrival) AS valid_to
FROM arrivals a
LEFT JOIN arrivals higher ON higher.scene_key = a.scene_key AND higher.baseline > a.baseline
GROUP BY a.scene_key, a.baseline, a.arrival
HAVING (min(higher.arrival) <= a.arrival) IS NOT TRUE
