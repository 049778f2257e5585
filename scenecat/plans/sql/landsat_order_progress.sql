-- uses: landsat_ticket_match
WITH ordered AS (
  SELECT order_id, min(label) AS label, count(DISTINCT download_id) AS requested,
         count(DISTINCT download_id) FILTER (status = 'failed') AS failed
  FROM order_records GROUP BY order_id
)
SELECT order_id, label, requested, coalesce(tickets, 0) AS received, failed,
       requested - received - failed AS remaining, remaining <= 0 AS complete
FROM ordered
LEFT JOIN (SELECT order_id, count(*) AS tickets FROM landsat_ticket_match GROUP BY order_id)
  USING (order_id)
