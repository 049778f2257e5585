WITH delivered AS (
  SELECT response_id, service, target, received_at, http_status, count(*) AS deliveries,
         CASE WHEN json_valid(body) THEN body END AS doc
  FROM search_responses WHERE service IN ('cdse', 'm2m') GROUP BY ALL
), opened AS (
  SELECT *, json_extract(doc, if(service = 'cdse', '$.value', '$.data.results')) AS items,
         if(service = 'm2m', doc ->> '$.errorCode', NULL) AS error_code
  FROM delivered
)
SELECT *, CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
    WHEN error_code IS NOT NULL THEN 'service_error'
    WHEN service = 'm2m' AND http_status IN (400, 401, 404) THEN 'http_error'
    WHEN json_type(items) IS DISTINCT FROM 'ARRAY' THEN 'no_items_field'
    WHEN json_array_length(items) >= if(service = 'cdse', 1000, 10000) THEN 'capped'
    ELSE 'ok' END AS outcome
FROM opened
