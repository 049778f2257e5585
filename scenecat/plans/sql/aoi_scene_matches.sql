-- uses: aoi_bounds
SELECT aoi_id, l.*,
       l.xmin <= b.xmin AND l.ymin <= b.ymin AND l.xmax >= b.xmax AND l.ymax >= b.ymax AS covers
FROM aoi_bounds b JOIN landsat_scenes l
  ON l.xmin <= b.xmax AND b.xmin <= l.xmax AND l.ymin <= b.ymax AND b.ymin <= l.ymax
