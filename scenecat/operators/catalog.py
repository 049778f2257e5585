"""Row-level filters and projections of the two catalogs, used as inputs by the other operators."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from scenecat.functions import geometry, names
from scenecat.functions.geometry import BBOX_COLUMNS, MIN_AREA
from scenecat.missions import S2_PRODUCT_TYPES


def s2_products(products: DataFrame) -> DataFrame:
    """Filter the catalog to Sentinel-2 Level-1C and Level-2A products."""
    return products.where(col("product_type").isin(*S2_PRODUCT_TYPES))


def with_scene(products: DataFrame) -> DataFrame:
    """Keep rows with a well-formed Sentinel-2 name and add ``scene_key`` and ``baseline``."""
    return products.where(names.s2_well_formed("name")).withColumns(
        {
            "scene_key": names.s2_scene_key("name"),
            "baseline": names.s2_field("name", "baseline"),
        }
    )


def s2_versions(products: DataFrame) -> DataFrame:
    """Return all cataloged versions of each Sentinel-2 scene."""
    return with_scene(s2_products(products))


def tiled_products(products: DataFrame, *product_types: str) -> DataFrame:
    """Return rows of the given product types that have a non-null ``tile_id``."""
    return products.where(
        col("product_type").isin(*product_types) & col("tile_id").isNotNull()
    )


def with_footprint_box(products: DataFrame) -> DataFrame:
    """Add the footprint's ``BBOX_COLUMNS``, skipping the parse if they are already present."""
    if set(BBOX_COLUMNS) <= set(products.columns):
        return products
    return products.select("*", geometry.parse_bbox_columns("footprint"))


def malformed_names(products: DataFrame) -> DataFrame:
    """Return rows whose name is too short to derive a scene key or archive folder."""
    return products.where(~names.s2_well_formed("name").eqNullSafe(True))


def s2_name_fields(products: DataFrame) -> DataFrame:
    """Parse Sentinel-2 product names into their fields, which are null for malformed names."""
    well_formed = names.s2_well_formed("name")
    return products.where("collection = 'SENTINEL-2'").select(
        "source_pos",
        well_formed.alias("well_formed"),
        *(
            when(well_formed, names.s2_field("name", f)).alias(f)
            for f in names.S2_FIELDS
        ),
        names.s2_scene_key("name").alias("scene_key"),
        names.s2_archive_path("name").alias("rel_path"),
    )


def landsat_id_fields(scenes: DataFrame) -> DataFrame:
    """Parse Landsat display IDs into their fields, which are null for malformed IDs."""
    well_formed = names.landsat_well_formed("display_id")
    satellite = names.landsat_satellite("display_id")
    fields = {
        "satellite": satellite,
        "pathrow": names.landsat_pathrow("display_id"),
        "tier": names.landsat_tier("display_id"),
        "order_dataset": names.sensor_dataset(satellite),
        "rel_path": names.landsat_archive_path("display_id"),
    }
    return scenes.select(
        "source_pos",
        well_formed.alias("well_formed"),
        *(when(well_formed, value).alias(name) for name, value in fields.items()),
    )


def footprint_geometry(products: DataFrame) -> DataFrame:
    """Compute each footprint's area, bounding box and geometry counts; null if it is unparseable."""
    shapes = products.select("source_pos", geometry.parse_shape_columns("footprint"))
    return shapes.withColumn("area", geometry.area("polygons")).selectExpr(
        "source_pos",
        "polygons IS NOT NULL AS readable",
        "array_size(polygons) AS polygon_count",
        "aggregate(polygons, 0, (n, rings) -> n + greatest(size(rings) - 1, 0)) AS hole_count",
        "array_size(flatten(flatten(polygons))) AS vertex_count",
        f"if(area < {MIN_AREA}, 0D, area) AS area",
        *BBOX_COLUMNS,
    )
