-- Sentinel-2 rows with a well-formed name. DuckDB numbers list elements from 1.
SELECT *, concat_ws('_', t[1], t[2], t[3], t[5], t[6]) AS scene_key, t[4] AS baseline
FROM (SELECT *, string_split(name, '_') AS t FROM cdse_products)
WHERE product_type IN ('S2MSI1C', 'S2MSI2A') AND len(t) >= 6
