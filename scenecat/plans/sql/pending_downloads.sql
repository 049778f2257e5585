-- uses: s2_fetch_plan, landsat_fetch_plan
SELECT 'cdse' AS service, search_id, outdir, rel_path, content_length AS size
FROM s2_fetch_plan JOIN cdse_products USING (source_pos) WHERE action = 'fetch'
UNION ALL
SELECT 'm2m', search_id, outdir, rel_path,
       (SELECT max(filesize) FROM download_options o
        WHERE o.entity_id = p.entity_id AND available AND download_system = 'ls_zip')
FROM landsat_fetch_plan p WHERE action = 'fetch'
