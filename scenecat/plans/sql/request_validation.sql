WITH documents AS (
  SELECT request_id, CASE WHEN json_valid(config) THEN config END AS doc FROM request_configs
), texts AS (
  SELECT request_id, doc,
    [if(json_type(doc, key) = 'VARCHAR', json_extract_string(doc, key), NULL)
     FOR key IN ['output_directory', 'shapefile', 'date_start', 'date_end']] AS text
  FROM documents
), parsed AS (
  SELECT *,
    [regexp_matches(t, '[^\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]') FOR t IN text[1:2]] AS filled,
    [if(regexp_full_match(t, '\d{4}-\d\d?-\d\d?') AND t >= '0001', TRY_CAST(t AS DATE), NULL)
     FOR t IN text[3:4]] AS day,
    list_bool_and([json_type(doc, flag) IS NOT DISTINCT FROM 'BOOLEAN' FOR flag IN
      ['query_landsat', 'query_sentinel2', 'download_landsat', 'download_sentinel2']]) AS flags_fine
  FROM texts
), assessed AS (
  SELECT request_id, json_type(doc) = 'OBJECT' AS is_object, unnest(range(11)) AS rule_no, unnest([
    json_type(doc) = 'OBJECT',
    flags_fine,
    filled[1],
    filled[2],
    filled[2] IS NOT TRUE OR text[2] IN (SELECT aoi_id FROM aoi_features),
    day[1] IS NOT NULL AND day[2] IS NOT NULL,
    (day[1] < day[2]) IS NOT FALSE,
    json_type(doc, 'max_cloudcover') IN ('UBIGINT', 'BIGINT')
      AND TRY_CAST(doc ->> 'max_cloudcover' AS INT) BETWEEN 0 AND 100,
    json_type(doc, 'landsat_satellite') = 'ARRAY' AND len([
      s FOR s IN json_extract_string(doc, '$.landsat_satellite[*]')
      IF coalesce(s, '') NOT IN ('LT05', 'LE07', 'LC08', 'LC09')]) = 0,
    json_type(doc, 's2_tile_list') = 'ARRAY' AND json_type(doc, 'landsat_tile_list') = 'ARRAY',
    NOT flags_fine OR ((doc ->> 'download_landsat') <= (doc ->> 'query_landsat')
      AND (doc ->> 'download_sentinel2') <= (doc ->> 'query_sentinel2'))
  ]) AS holds
  FROM parsed
)
SELECT request_id, rule_no::INT AS rule_no,
       rule_no = min(rule_no) OVER (PARTITION BY request_id) AS is_first
FROM assessed
WHERE holds IS NOT TRUE AND (is_object OR rule_no = 0)
