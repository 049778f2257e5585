-- uses: response_items
WITH typed AS (
  SELECT response_id, item_no, item ->> '$.displayId' AS display_id,
    item ->> '$.entityId' AS entity_id, target AS dataset,
    TRY_CAST(left(item ->> '$.temporalCoverage.startDate', 10) AS DATE) AS acquired,
    TRY_CAST(item ->> '$.cloudCover' AS DOUBLE) AS cloud_cover,
    TRY_CAST(json_extract(item, '$.spatialBounds.coordinates[*][*][0]') AS DOUBLE[]) AS xs,
    TRY_CAST(json_extract(item, '$.spatialBounds.coordinates[*][*][1]') AS DOUBLE[]) AS ys
  FROM response_items WHERE service = 'm2m'
)
SELECT * EXCLUDE (xs, ys),
       list_min(xs) AS xmin, list_min(ys) AS ymin, list_max(xs) AS xmax, list_max(ys) AS ymax
FROM typed
WHERE display_id IS NOT NULL AND entity_id IS NOT NULL AND acquired IS NOT NULL
