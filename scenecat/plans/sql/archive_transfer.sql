WITH numbered AS (
  SELECT *, row_number() OVER (source ORDER BY attempt) AS try_no, count(*) OVER source AS replies
  FROM transfer_replies WINDOW source AS (PARTITION BY source_ref)
), last_used AS (
  SELECT *, if(http_status = 200 AND octet_length(body) > 0, body, NULL) AS file
  FROM numbered
  WHERE http_status NOT IN (500, 502, 503, 504) OR try_no IN (6, replies)
  QUALIFY row_number() OVER (PARTITION BY source_ref ORDER BY try_no) = 1
)
SELECT source_ref, if(file IS NULL, 'failed', 'saved') AS status, try_no::INT AS tries,
       http_status AS last_status, octet_length(file) AS size_bytes, sha256(file) AS sha256
FROM last_used
