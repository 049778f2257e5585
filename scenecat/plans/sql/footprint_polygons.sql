-- The readable footprints, all in MultiPolygon nesting.
WITH documents AS (
  SELECT source_pos, CASE WHEN json_valid(footprint) THEN footprint END AS doc FROM cdse_products
), parsed AS (
  SELECT source_pos, CASE doc ->> 'type'
      WHEN 'Polygon' THEN [TRY_CAST(json_extract(doc, 'coordinates') AS DOUBLE[][][])]
      WHEN 'MultiPolygon' THEN TRY_CAST(json_extract(doc, 'coordinates') AS DOUBLE[][][][])
    END AS polygons
  FROM documents
)
SELECT * FROM parsed WHERE len(flatten(flatten(polygons))) > 0
