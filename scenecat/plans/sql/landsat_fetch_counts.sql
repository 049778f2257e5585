-- uses: landsat_archive_checks
SELECT search_id, count(display_id) AS found, count(*) FILTER (held) AS already_downloaded,
       count(*) FILTER (selected AND NOT held) AS to_download
FROM searches s LEFT JOIN landsat_archive_checks USING (search_id)
WHERE service = 'm2m' AND s.outdir IS NOT NULL GROUP BY search_id
