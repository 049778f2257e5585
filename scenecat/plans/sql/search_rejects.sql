-- uses: aoi_bounds
SELECT * FROM (
  SELECT search_id, service, aoi_id,
    if(service = 'cdse', coalesce(data_collection, 'S2MSI1C'), NULL) AS data_collection,
    CASE WHEN service NOT IN ('cdse', 'm2m') THEN 'unknown_service'
      WHEN service = 'cdse' AND s.data_collection NOT IN
        ('S2MSI1C', 'S2MSI2A', 'SY_2_SYN___', 'LANDSAT-5', 'LANDSAT-7', 'LANDSAT-8-ESA')
        THEN 'unsupported_collection'
      WHEN aoi_id IS NOT NULL AND status IS NULL THEN 'unknown_aoi'
      WHEN status = 'empty' THEN 'empty_aoi'
      WHEN status = 'unsupported_crs' THEN 'unsupported_crs' END AS reason
  FROM searches s LEFT JOIN aoi_bounds USING (aoi_id)
) WHERE reason IS NOT NULL
