-- The data of each usable reply of the ordering service.
SELECT *, json_extract(doc, '$.data') AS data,
       coalesce(json_array_length(data, '$.preparingDownloads'), 0) > 0 AS preparing
FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS doc FROM order_exchanges)
WHERE json_type(doc) = 'OBJECT' AND json_extract_string(doc, '$.errorCode') IS NULL
  AND coalesce(http_status, 200) NOT IN (400, 401, 404)
