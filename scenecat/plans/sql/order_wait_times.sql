-- uses: awaited_downloads
SELECT label, timezone('UTC', ordered_at)::DATE AS order_date, count(*) AS download_count,
       count(wait) AS ready_count,
       list(wait ORDER BY wait NULLS LAST)[(count(wait) + 1) // 2] AS p50_seconds,
       list(wait ORDER BY wait NULLS LAST)[(95 * count(wait) + 99) // 100] AS p95_seconds
FROM awaited_downloads GROUP BY label, order_date
