WITH asked AS (
  SELECT * FROM searches WHERE aoi_id IS NOT NULL AND date_start <= date_end
), openings AS (
  SELECT DISTINCT service, aoi_id, date_start AS range_start FROM asked a
  WHERE NOT EXISTS (SELECT 1 FROM asked b WHERE b.service = a.service AND b.aoi_id = a.aoi_id
                    AND b.date_start < a.date_start AND b.date_end >= a.date_start)
), placed AS (
  SELECT search_id, service, aoi_id, date_end, max(range_start) AS range_start
  FROM asked JOIN openings USING (service, aoi_id) WHERE range_start <= date_start GROUP BY ALL
)
SELECT service, aoi_id, range_start, max(date_end) AS range_end, count(*) AS search_count
FROM placed GROUP BY ALL
