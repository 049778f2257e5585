-- uses: s2_versions
SELECT scene_key, count(DISTINCT baseline) AS n_baselines, count(*) AS n_rows,
       min(baseline) AS lowest_baseline, max(baseline) AS highest_baseline
FROM s2_versions GROUP BY scene_key HAVING n_baselines > 1
