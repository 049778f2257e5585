-- uses: response_items
WITH picked AS (
  SELECT *,
    [[json_extract_string(a, '$.Value') FOR a IN json_extract(item, '$.Attributes[*]')
      IF json_extract_string(a, '$.Name') = wanted][1]
     FOR wanted IN ['productType', 'tileId', 'cloudCover']] AS attribute,
    [timezone('UTC', TRY_CAST(json_extract_string(item, path) AS TIMESTAMP))
     FOR path IN ['$.ContentDate.Start', '$.PublicationDate', '$.ModificationDate']] AS instant
  FROM response_items WHERE service = 'cdse'
), typed AS (
  SELECT response_id, item_no, item ->> '$.Id' AS product_id, item ->> '$.Name' AS name,
    item ->> '$.Collection.Name' AS collection, attribute[1] AS product_type,
    attribute[2] AS tile_id, TRY_CAST(attribute[3] AS DOUBLE) AS cloud_cover,
    instant[1] AS sensing_time, instant[2] AS published_at, instant[3] AS modified_at,
    TRY_CAST(item ->> '$.ContentLength' AS BIGINT) AS content_length,
    item ->> '$.GeoFootprint' AS footprint
  FROM picked
)
SELECT * FROM typed
WHERE product_id IS NOT NULL AND name IS NOT NULL AND collection IS NOT NULL
  AND sensing_time IS NOT NULL AND modified_at IS NOT NULL
