-- uses: boxed_searches, landsat_dataset_lookup
-- The listings of each search's datasets, area and dates.
SELECT search_id, max_cc, pathrow_list, tier_list, l.*
FROM boxed_searches
JOIN landsat_dataset_lookup d USING (search_id)
JOIN landsat_scenes l ON l.dataset = d.dataset
WHERE acquired BETWEEN date_start AND date_end
  AND xmin <= east AND west <= xmax AND ymin <= north AND south <= ymax
