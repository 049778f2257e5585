-- uses: pending_downloads
WITH files AS (
  SELECT outdir, service, rel_path, max(size) FILTER (size > 0) AS size
  FROM pending_downloads GROUP BY ALL
), volume AS (
  SELECT outdir, service, count(*) AS file_count, coalesce(sum(size), 0)::BIGINT AS known_bytes,
         count(*) - count(size) AS unknown_count
  FROM files GROUP BY ALL
)
SELECT * FROM (
  SELECT outdir, service, count(*) AS plan_rows, count(DISTINCT search_id) AS search_count
  FROM pending_downloads GROUP BY ALL
) JOIN volume USING (outdir, service)
