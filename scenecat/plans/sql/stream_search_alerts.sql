-- uses: cdse_hits
SELECT DISTINCT search_id, product_id, outdir FROM cdse_hits WHERE published_at > submitted_at
