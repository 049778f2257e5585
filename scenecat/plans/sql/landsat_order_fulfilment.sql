-- uses: order_replies, landsat_order_placement, landsat_scene_dedup, landsat_id_fields
-- uses: archive_transfer
WITH downloads AS (
  SELECT order_id, download_id, bool_or(status = 'failed') AS failed,
         bool_or(status != 'failed') AS awaited
  FROM landsat_order_placement WHERE kind = 'record' GROUP BY ALL
), tickets AS (
  SELECT t.* FROM landsat_order_placement t JOIN downloads USING (order_id, download_id)
  WHERE kind = 'ticket' AND (poll_no IS NULL OR awaited)
), polls AS (
  -- A poll is taken if some download has neither failed nor a ticket from before it.
  SELECT DISTINCT p.order_id, p.exchange_id
  FROM order_exchanges p JOIN downloads d USING (order_id)
  WHERE endpoint = 'download-retrieve' AND NOT failed
    AND order_id IN (
      SELECT order_id FROM order_replies WHERE preparing AND endpoint = 'download-request')
    AND NOT EXISTS (
      SELECT 1 FROM tickets t
      WHERE t.order_id = d.order_id AND t.download_id = d.download_id
        AND (poll_no IS NULL OR (poll_no, t.exchange_id) < (p.call_no, p.exchange_id)))
), firsts AS (
  SELECT order_id, download_id, label, entity_id, url FROM tickets
  WHERE poll_no IS NULL OR exchange_id IN (SELECT exchange_id FROM polls)
  QUALIFY row_number() OVER (
    PARTITION BY order_id, download_id ORDER BY replied_at, url, entity_id NULLS LAST, label) = 1
), paths AS (
  SELECT entity_id, 'download-' || satellite AS label, arg_min(rel_path, first_pos) AS rel_path
  FROM landsat_scene_dedup JOIN landsat_id_fields ON source_pos = last_pos GROUP BY ALL
)
SELECT order_id, download_id,
  (SELECT count(*) FROM polls WHERE polls.order_id = downloads.order_id) AS order_polls,
  url, rel_path,
  CASE WHEN url IS NULL AND failed THEN 'refused' WHEN url IS NULL THEN 'waiting'
       WHEN rel_path IS NULL THEN 'unmatched' ELSE coalesce(status, 'failed') END AS status,
  size_bytes, sha256
FROM downloads
LEFT JOIN firsts USING (order_id, download_id)
LEFT JOIN paths USING (entity_id, label)
LEFT JOIN archive_transfer ON source_ref = if(rel_path IS NULL, NULL, url)
