WITH accepted AS (
  SELECT * FROM download_tickets t
  WHERE poll_no IS NULL OR EXISTS (
    SELECT 1 FROM order_records r
    WHERE r.order_id = t.order_id AND r.download_id = t.download_id
      AND status IN ('new', 'duplicate'))
)
SELECT order_id, download_id, label, entity_id, url, seen_at, count(*) OVER download AS listings
FROM accepted
WINDOW download AS (PARTITION BY order_id, download_id)
QUALIFY row_number() OVER (download ORDER BY seen_at, url, entity_id NULLS LAST, label) = 1
