SELECT * FROM landsat_scenes
