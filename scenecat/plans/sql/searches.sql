-- uses: request_ingest
-- The searches that valid requests stand for. A statement that uses this file first reads them in
-- place of the input table. Landsat searches get odd ids and Sentinel searches even ones.
SELECT 2 * request_id::HUGEINT + (service = 'm2m')::INT AS search_id, request_id, service, aoi_id,
  date_start, date_end, max_cloudcover AS max_cc, 'S2MSI1C' AS data_collection,
  s2_tile_list AS tile_list, true AS filter_baseline, true AS filter_date,
  NULL::VARCHAR[] AS ron_list, landsat_satellite AS sat_list, landsat_tile_list AS pathrow_list,
  ['T1'] AS tier_list,
  if(if(service = 'm2m', download_landsat, download_sentinel2), output_directory, NULL) AS outdir
FROM (SELECT *, unnest(['cdse', 'm2m']) AS service FROM request_ingest)
WHERE if(service = 'm2m', query_landsat, query_sentinel2)
