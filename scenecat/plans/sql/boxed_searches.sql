-- uses: aoi_bounds
SELECT s.* REPLACE (coalesce(max_cc, 90) AS max_cc,
                    coalesce(data_collection, 'S2MSI1C') AS data_collection,
                    coalesce(filter_baseline, true) AS filter_baseline,
                    coalesce(filter_date, true) AS filter_date),
       coalesce(xmin, -180) AS west, coalesce(ymin, -90) AS south,
       coalesce(xmax, 180) AS east, coalesce(ymax, 90) AS north
FROM searches s LEFT JOIN aoi_bounds b ON s.aoi_id = b.aoi_id
WHERE s.aoi_id IS NULL OR status = 'ok'
