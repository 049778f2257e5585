-- uses: landsat_offers
SELECT * FROM landsat_offers WHERE cloud_cover BETWEEN 0 AND max_cc
