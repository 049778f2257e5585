WITH pauses AS (
  SELECT *, epoch_us(modified_at) - lag(epoch_us(modified_at)) OVER archive AS pause
  FROM archive_inventory WINDOW archive AS (PARTITION BY outdir ORDER BY modified_at)
), numbered AS (
  SELECT *, count(*) FILTER (pause > 1800e6) OVER archive AS session_no
  FROM pauses WINDOW archive AS (PARTITION BY outdir ORDER BY modified_at)
)
SELECT outdir, min(modified_at) AS first_at, max(modified_at) AS last_at, count(*) AS file_count,
       count(*) FILTER (size_bytes = 0) AS empty_count, sum(size_bytes)::BIGINT AS total_bytes
FROM numbered GROUP BY outdir, session_no
