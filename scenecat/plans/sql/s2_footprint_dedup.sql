-- uses: s2_covers
SELECT source_pos, product_id, scene_key
FROM s2_versions
WHERE source_pos NOT IN (SELECT loser FROM s2_covers)
