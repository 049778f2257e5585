WITH placed AS (
  SELECT *, (http_status = 200 AND octet_length(body) > 0) IS TRUE AS good,
         floor(epoch(replied_at) / 900) - unnest(range(4)) AS quarter_no
  FROM transfer_replies
)
SELECT service, to_timestamp(quarter_no * 900) AS window_start, count(*) AS reply_count,
       count(*) FILTER (http_status IS NULL OR http_status IN (500, 502, 503, 504))
         AS retryable_count,
       count(*) FILTER (NOT good) / count(*) AS error_rate,
       coalesce(sum(octet_length(body)) FILTER (good), 0)::BIGINT AS good_bytes
FROM placed GROUP BY service, quarter_no
