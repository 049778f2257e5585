-- uses: sensor_datasets
SELECT DISTINCT search_id, dataset
FROM searches JOIN sensor_datasets
  ON coalesce(len(sat_list), 0) = 0 OR list_contains(sat_list, satellite)
WHERE service = 'm2m'
