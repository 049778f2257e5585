-- uses: cdse_search_steps
WITH stages (search_id, stage, applied, enters, leaves) AS (
  SELECT search_id, 'baseline', filter_baseline, true, after_baseline FROM cdse_search_steps
  UNION ALL
  SELECT search_id, 'footprint', filter_date, after_baseline, after_footprint FROM cdse_search_steps
  UNION ALL
  SELECT search_id, 'orbit', filter_orbit, after_footprint, after_orbit FROM cdse_search_steps
)
SELECT search_id, stage, applied, count(*) FILTER (enters) AS rows_before,
       count(*) FILTER (leaves) AS rows_after, rows_before - rows_after AS rows_removed
FROM stages GROUP BY search_id, stage, applied
