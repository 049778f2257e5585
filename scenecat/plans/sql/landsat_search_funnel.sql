-- uses: landsat_offers
WITH assessed AS (
  SELECT *, string_split(display_id, '_') AS t, cloud_cover BETWEEN 0 AND max_cc AS clear,
    clear AND (coalesce(len(pathrow_list), 0) = 0 OR list_contains(pathrow_list, t[3])) AS placed,
    placed AND (coalesce(len(tier_list), 0) = 0 OR list_contains(tier_list, t[-1])) AS selected
  FROM landsat_offers
)
SELECT search_id, count(DISTINCT display_id) AS offered,
       count(DISTINCT display_id) FILTER (clear) AS after_cloud,
       count(DISTINCT display_id) FILTER (placed) AS after_pathrows,
       count(DISTINCT display_id) FILTER (selected) AS after_tiers
FROM searches LEFT JOIN assessed USING (search_id) WHERE service = 'm2m' GROUP BY search_id
