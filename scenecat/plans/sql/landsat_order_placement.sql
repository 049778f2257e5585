-- uses: order_replies
WITH lists (endpoint, path, kind, status) AS (VALUES
  ('download-options', '$', 'option', NULL),
  ('download-request', '$.failed', 'record', 'failed'),
  ('download-request', '$.availableDownloads', 'ticket', NULL),
  ('download-retrieve', '$.available', 'ticket', NULL)
), objects (endpoint, path, kind, status) AS (VALUES
  ('download-request', '$.newRecords', 'record', 'new'),
  ('download-request', '$.duplicateProducts', 'record', 'duplicate')
), entries AS (
  SELECT *, unnest(json_extract(json_extract(data, path), '$[*]')) AS entry
  FROM order_replies JOIN lists USING (endpoint)
  WHERE NOT (preparing AND path = '$.availableDownloads')
  UNION ALL
  SELECT *, json_object('downloadId', unnest(json_keys(data, path)),
                        'entityId', unnest(json_extract(json_extract(data, path), '$.*')))
  FROM order_replies JOIN objects USING (endpoint)
)
SELECT exchange_id, order_id, label, replied_at, kind,
  json_extract_string(entry, '$.entityId') AS entity_id,
  if(kind = 'option', json_extract_string(entry, '$.id'), NULL) AS product_id,
  if(kind = 'option', TRY_CAST(entry ->> '$.available' AS BOOLEAN), NULL) AS available,
  if(kind = 'option', json_extract_string(entry, '$.downloadSystem'), NULL) AS download_system,
  if(kind = 'option', TRY_CAST(entry ->> '$.filesize' AS BIGINT), NULL) AS filesize,
  if(kind = 'option', NULL, TRY_CAST(entry ->> '$.downloadId' AS BIGINT)) AS download_id,
  status,
  if(endpoint = 'download-retrieve', call_no, NULL) AS poll_no,
  if(kind = 'ticket', json_extract_string(entry, '$.url'), NULL) AS url
FROM entries
WHERE CASE kind WHEN 'option' THEN entity_id || product_id
                WHEN 'record' THEN entity_id || download_id
                ELSE url || download_id END IS NOT NULL
