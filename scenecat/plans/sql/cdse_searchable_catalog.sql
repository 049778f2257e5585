-- uses: footprint_geometry
SELECT p.*, xmin, ymin, xmax, ymax FROM cdse_products p JOIN footprint_geometry USING (source_pos)
