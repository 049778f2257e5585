-- uses: cdse_offers
SELECT * FROM cdse_offers WHERE cloud_cover < max_cc AND on_tile
