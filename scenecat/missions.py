"""Constants for the two catalog services and their satellite missions."""

# Service codes: the Sentinel catalog and the Landsat catalog.
CDSE = "cdse"
M2M = "m2m"

# Product types and mirrored Landsat collections that are searchable in the Sentinel catalog.
LEVEL_1C = "S2MSI1C"
LEVEL_2A = "S2MSI2A"
S2_PRODUCT_TYPES = (LEVEL_1C, LEVEL_2A)
SEARCHABLE_PRODUCT_TYPES = (LEVEL_1C, LEVEL_2A, "SY_2_SYN___")
SEARCHABLE_COLLECTIONS = ("LANDSAT-5", "LANDSAT-7", "LANDSAT-8-ESA")

# The Collection 2 Level-1 dataset of each Landsat sensor, in the order that results are listed.
SENSOR_DATASETS = {
    "LT05": "landsat_tm_c2_l1",
    "LE07": "landsat_etm_c2_l1",
    "LC08": "landsat_ot_c2_l1",
    "LC09": "landsat_ot_c2_l1",
}
SENSORS = tuple(SENSOR_DATASETS)
DATASETS = tuple(dict.fromkeys(SENSOR_DATASETS.values()))

# Landsat orders: the download system for full product bundles, and the order label prefix.
BUNDLE_SYSTEM = "ls_zip"
ORDER_LABEL_PREFIX = "download-"

# Maximum number of results that each service returns per request.
RESULT_CAPS = {CDSE: 1_000, M2M: 10_000}

# Search defaults: maximum cloud cover in percent, and the bounding box (west, south, east, north)
# used when no area of interest is given.
DEFAULT_MAX_CLOUD = 90
WORLD_BBOX = (-180.0, -90.0, 180.0, 90.0)
