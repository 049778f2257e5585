-- Every feature, with null polygons if it is unreadable.
WITH documents AS (
  SELECT *, CASE WHEN json_valid(geometry) THEN geometry END AS doc FROM aoi_features
), parsed AS (
  SELECT feature_id, aoi_id, coalesce(epsg, 4326) AS epsg, CASE doc ->> 'type'
      WHEN 'Polygon' THEN [TRY_CAST(json_extract(doc, 'coordinates') AS DOUBLE[][][])]
      WHEN 'MultiPolygon' THEN TRY_CAST(json_extract(doc, 'coordinates') AS DOUBLE[][][][])
    END AS polygons
  FROM documents
)
SELECT feature_id, aoi_id, epsg,
       if(len(flatten(flatten(polygons))) > 0, polygons, NULL) AS polygons,
       epsg IN (4326, 3857) OR epsg BETWEEN 32601 AND 32660 OR epsg BETWEEN 32701 AND 32760
         AS supported
FROM parsed
