-- uses: request_validation
WITH valid AS MATERIALIZED (
  SELECT request_id, config AS doc FROM request_configs
  WHERE request_id NOT IN (SELECT request_id FROM request_validation)
), with_lists AS (
  SELECT *, [
    [if(json_type(entry) = 'VARCHAR', json_extract_string(entry, '$'), NULL)
     FOR entry IN json_extract(json_extract(doc, key), '$[*]')]
    FOR key IN ['landsat_satellite', 's2_tile_list', 'landsat_tile_list']] AS lists
  FROM valid
)
SELECT request_id, doc ->> 'shapefile' AS aoi_id, doc ->> 'output_directory' AS output_directory,
  (doc ->> 'date_start')::DATE AS date_start, (doc ->> 'date_end')::DATE AS date_end,
  (doc ->> 'query_landsat')::BOOLEAN AS query_landsat,
  (doc ->> 'query_sentinel2')::BOOLEAN AS query_sentinel2,
  (doc ->> 'download_landsat')::BOOLEAN AS download_landsat,
  (doc ->> 'download_sentinel2')::BOOLEAN AS download_sentinel2,
  (doc ->> 'max_cloudcover')::INT AS max_cloudcover,
  lists[1] AS landsat_satellite, lists[2] AS s2_tile_list, lists[3] AS landsat_tile_list
FROM with_lists
