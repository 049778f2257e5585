-- uses: landsat_search, landsat_id_fields
SELECT r.*, outdir, rel_path, satellite, pathrow, tier, order_dataset,
  size_bytes IS NOT NULL AS held,
  well_formed AND (coalesce(len(pathrow_list), 0) = 0 OR list_contains(pathrow_list, pathrow))
    AND (coalesce(len(tier_list), 0) = 0 OR list_contains(tier_list, tier)) AS selected
FROM landsat_search r JOIN searches USING (search_id) JOIN landsat_id_fields USING (source_pos)
LEFT JOIN archive_inventory USING (outdir, rel_path)
WHERE outdir IS NOT NULL
