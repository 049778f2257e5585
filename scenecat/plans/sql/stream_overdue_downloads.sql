-- uses: awaited_downloads
SELECT order_id, download_id, ordered_at, first_seen_at,
       if(wait IS NULL, 'missing', 'late') AS state
FROM awaited_downloads WHERE wait IS NULL OR wait > 3600
