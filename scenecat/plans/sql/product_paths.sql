SELECT source_pos, content_length,
       'Sentinel2/' || if(tile = '', '', tile || '/') || replace(name, '.SAFE', '.zip') AS rel_path
FROM (SELECT *, string_split(name, '_')[6] AS tile FROM cdse_products)
