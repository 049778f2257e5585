-- uses: response_items
WITH RECURSIVE items AS (
  SELECT response_id, item_no, item,
         if(json_type(item, '$.Id') = 'VARCHAR', item ->> '$.Id', NULL) AS product_id
  FROM response_items WHERE service = 'cdse' AND json_type(item) = 'OBJECT'
), entries AS (
  SELECT response_id, item_no, unnest(listed) AS entry, unnest(range(len(listed))) AS entry_no
  FROM (SELECT *, json_extract(item, '$.Attributes[*]') AS listed FROM items)
), firsts AS (
  SELECT response_id, item_no, entry ->> '$.Name' AS name,
         arg_min(coalesce(entry -> '$.Value', 'null'), entry_no) AS value
  FROM entries WHERE json_type(entry, '$.Name') = 'VARCHAR' GROUP BY ALL
), attributes AS (
  SELECT response_id, item_no, json_group_object(name, value) AS by_name FROM firsts GROUP BY ALL
), nodes AS (
  SELECT response_id, item_no, '' AS field, item AS value FROM items
  UNION ALL
  SELECT response_id, item_no, field || step,
    if(field || step = '/Attributes' AND json_type(value, step) = 'ARRAY',
       coalesce(by_name, '{}'), coalesce(json_extract(value, step), 'null'))
  FROM (SELECT *, '/' || replace(replace(unnest(json_keys(value)), '~', '~0'), '/', '~1') AS step
        FROM nodes)
  LEFT JOIN attributes USING (response_id, item_no)
)
SELECT response_id, item_no, field, product_id,
  CASE WHEN json_type(value) = 'VARCHAR' THEN 'string'
       WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
       ELSE lower(json_type(value)) END AS kind,
  if(kind IN ('string', 'boolean'), value ->> '$', NULL) AS text_value,
  if(kind = 'number', TRY_CAST(value AS DOUBLE), NULL) AS number_value,
  value::VARCHAR AS json_value
FROM nodes JOIN items USING (response_id, item_no)
WHERE field != '' AND len(json_keys(value)) = 0
