SELECT order_id, download_id, min(r.label) AS label, min(ordered_at) AS ordered_at,
       min(seen_at) AS first_seen_at,
       (epoch_us(min(seen_at)) - epoch_us(min(ordered_at))) / 1e6 AS wait
FROM order_records r LEFT JOIN download_tickets USING (order_id, download_id)
WHERE status IN ('new', 'duplicate') GROUP BY order_id, download_id
