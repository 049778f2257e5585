-- uses: s2_overlap_pairs
-- Each pair of versions in which the winner ranks first and all but covers the loser.
WITH ranked AS (
  SELECT source_pos,
    row_number() OVER (PARTITION BY scene_key ORDER BY area DESC, name, source_pos) AS r
  FROM s2_versions JOIN footprint_geometry USING (source_pos)
)
SELECT if(a.r < b.r, pos_a, pos_b) AS winner, if(a.r < b.r, pos_b, pos_a) AS loser,
       least(a.r, b.r) AS winner_rank
FROM s2_overlap_pairs JOIN ranked a ON a.source_pos = pos_a JOIN ranked b ON b.source_pos = pos_b
WHERE overlap >= 0.95
