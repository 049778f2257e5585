-- uses: s2_versions
WITH chosen AS (
  SELECT concat_ws('_', t[1], t[3], t[5], t[6]) AS acquisition_key, product_type, name, baseline
  FROM s2_versions
  QUALIFY row_number() OVER (PARTITION BY acquisition_key, product_type
                             ORDER BY baseline DESC, source_pos DESC) = 1
)
SELECT acquisition_key,
  CASE WHEN b.name IS NULL THEN 'l1c_only' WHEN a.name IS NULL THEN 'l2a_only' ELSE 'both' END
    AS levels,
  a.name AS l1c_name, b.name AS l2a_name, a.baseline = b.baseline AS same_baseline
FROM (FROM chosen WHERE product_type = 'S2MSI1C') a
FULL JOIN (FROM chosen WHERE product_type = 'S2MSI2A') b USING (acquisition_key)
