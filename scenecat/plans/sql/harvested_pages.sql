-- uses: boxed_searches, search_rejects, landsat_dataset_lookup
-- The pages that each search asks for. Only a good one has items.
WITH RECURSIVE requests AS (
  SELECT DISTINCT search_id, data_collection AS target,
    unnest(if(data_collection LIKE 'LANDSAT%' OR coalesce(len(tile_list), 0) = 0,
              [NULL], list_distinct(tile_list))) AS tile
  FROM boxed_searches ANTI JOIN search_rejects USING (search_id) WHERE service = 'cdse'
  UNION ALL
  SELECT search_id, dataset, NULL FROM boxed_searches JOIN landsat_dataset_lookup USING (search_id)
), tries AS (
  SELECT r.*, e.service, page_offset, http_status, if(json_valid(body), body, NULL) AS doc,
         row_number() OVER (page ORDER BY exchange_id) AS try_no, count(*) OVER page AS replies
  FROM requests r JOIN boxed_searches s USING (search_id)
  JOIN search_exchanges e
    ON (e.service, e.target, e.date_start, e.date_end, e.max_cc)
       = (s.service, r.target, s.date_start, s.date_end, s.max_cc)
    AND e.tile IS NOT DISTINCT FROM r.tile
  WHERE greatest(abs(xmin - west), abs(ymin - south), abs(xmax - east), abs(ymax - north)) <= 1e-4
  WINDOW page AS (PARTITION BY search_id, r.target, r.tile, page_offset)
), last_tries AS (
  SELECT *, json_extract(doc, if(service = 'cdse', '$.value', '$.data.results')) AS listed
  FROM tries WHERE http_status NOT IN (500, 502, 503, 504) OR try_no IN (6, replies)
  QUALIFY row_number() OVER (PARTITION BY search_id, target, tile, page_offset ORDER BY try_no) = 1
), answers AS (
  SELECT (search_id, target, tile) AS request, page_offset,
    if(http_status = 200 AND json_type(listed) = 'ARRAY'
       AND (service = 'cdse' OR (doc ->> '$.errorCode') IS NULL),
       json_extract(listed, '$[*]'), NULL) AS items,
    doc ->> if(service = 'cdse', '$."@odata.nextLink"', '$.data.nextRecord') AS more,
    least(doc ->> '$.detail', doc ->> '$.errorMessage') AS message
  FROM last_tries
), asked AS (
  SELECT *, (search_id, target, tile) AS request, 0::BIGINT AS page_offset FROM requests
  UNION ALL
  SELECT search_id, target, tile, request, page_offset + len(items)
  FROM asked JOIN answers USING (request, page_offset) WHERE len(items) > 0 AND more IS NOT NULL
)
SELECT search_id, service, target, tile, page_offset, items, message
FROM asked JOIN boxed_searches USING (search_id) LEFT JOIN answers USING (request, page_offset)
