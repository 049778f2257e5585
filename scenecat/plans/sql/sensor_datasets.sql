SELECT * FROM (VALUES ('LT05', 'landsat_tm_c2_l1', 1), ('LE07', 'landsat_etm_c2_l1', 2),
                      ('LC08', 'landsat_ot_c2_l1', 3), ('LC09', 'landsat_ot_c2_l1', 3))
  AS sensors (satellite, dataset, dataset_no)
