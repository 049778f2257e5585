"""Reproject area of interest (AOI) features to WGS84 and compute their search bounding boxes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    expr,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from scenecat.functions import geometry, projections
from scenecat.functions.evaluation import once
from scenecat.functions.geometry import BBOX_COLUMNS, WINDOW_COLUMNS
from scenecat.session import repartition_across_cores

# EPSG codes of the supported coordinate reference systems (CRS). A null code defaults to LON_LAT.
LON_LAT = 4326
WEB_MERCATOR = 3857
UTM_NORTH = 32600
UTM_SOUTH = 32700
UTM_ZONES = 60

VERTEX_INDEX_COLUMNS = ("polygon_no", "ring_no", "vertex_no")


def is_supported_crs() -> Column:
    """Check whether the ``epsg`` column identifies a CRS that ``to_lon_lat`` supports."""
    return expr(f"""coalesce(epsg, {LON_LAT}) IN ({LON_LAT}, {WEB_MERCATOR})
        OR epsg BETWEEN {UTM_NORTH + 1} AND {UTM_NORTH + UTM_ZONES}
        OR epsg BETWEEN {UTM_SOUTH + 1} AND {UTM_SOUTH + UTM_ZONES}""")


def to_lon_lat(points: DataFrame) -> DataFrame:
    """Add WGS84 ``lon`` and ``lat`` by reprojecting ``x`` and ``y`` from a supported ``epsg``."""
    is_utm = f"epsg > {UTM_NORTH}"
    is_lon_lat = f"coalesce(epsg, {LON_LAT}) = {LON_LAT}"
    mercator = projections.WEB_MERCATOR
    expr_chain = {
        "a": f"{projections.WGS84_AXIS}D",
        "de": f"x - if({is_utm}, 500000, 0)",
        "dn": f"y - if(epsg > {UTM_SOUTH}, 10000000, 0)",
        **projections.WGS84_UTM,
        "lam": f"if({is_utm}, epsg % 100 * 6 - 183 + degrees(dlam), degrees({mercator['dlam']}))",
        "lon": f"if({is_lon_lat}, x, {projections.wrap_longitude_sql('lam')})",
        "lat": f"if({is_lon_lat}, y, degrees(if({is_utm}, phi, {mercator['phi']})))",
    }
    return projections.apply_chain(points, expr_chain).select(
        *points.columns, "lon", "lat"
    )


def parse_features(features: DataFrame) -> DataFrame:
    """Replace ``geometry`` with parsed ``polygons``, which is null if parsing fails."""
    parsed = features.withColumn("polygons", once(geometry.parse_polygons("geometry")))
    return parsed.drop("geometry")


def explode_vertices(shapes: DataFrame) -> DataFrame:
    """Explode ``polygons`` to one row per vertex, with ``VERTEX_INDEX_COLUMNS``, ``x`` and ``y``."""
    other_columns = [name for name in shapes.columns if name != "polygons"]
    return (
        shapes.selectExpr("*", "posexplode(polygons) AS (polygon_no, rings)")
        .selectExpr("*", "posexplode(rings) AS (ring_no, ring)")
        .selectExpr("*", "posexplode(ring) AS (vertex_no, point)")
        .selectExpr(
            *other_columns, *VERTEX_INDEX_COLUMNS, "point[0] AS x", "point[1] AS y"
        )
    )


def aoi_vertices(features: DataFrame) -> DataFrame:
    """Return the WGS84 vertices of all features with a parseable geometry and a supported CRS."""
    points = explode_vertices(parse_features(features.where(is_supported_crs())))
    return to_lon_lat(points).select(
        "feature_id", *VERTEX_INDEX_COLUMNS, "aoi_id", "lon", "lat"
    )


def get_rejected_features(features: DataFrame) -> DataFrame:
    """Return the features that ``aoi_vertices`` excludes, each with a rejection ``reason``."""
    reason = when(col("polygons").isNull(), "unreadable_geometry").when(
        ~is_supported_crs(), "unsupported_crs"
    )
    flagged = parse_features(features).select(
        "feature_id", "aoi_id", "epsg", reason.alias("reason")
    )
    return flagged.where("reason IS NOT NULL")


def aoi_bounds(features: DataFrame) -> DataFrame:
    """Return each AOI's ``status`` and, if it is ``ok``, the bounding box of all its features.

    Vertices are reprojected before the bounds are computed. Unparseable features are ignored, but
    any parseable feature in an unsupported CRS makes the AOI's bounding box null, because a box
    around only the remaining features would silently omit part of the area.
    """
    points = (
        parse_features(features)
        .select("aoi_id", "epsg", posexplode_outer(geometry.vertices("polygons")))
        .selectExpr(
            "aoi_id", "epsg", "pos = 0 AS opens_feature", "col[0] AS x", "col[1] AS y"
        )
    )
    aoi_stats = (
        to_lon_lat(points)
        .groupBy("aoi_id")
        .agg(
            count_if("opens_feature").alias("feature_count"),
            count_if(col("opens_feature") & ~is_supported_crs()).alias("unsupported"),
            *geometry.bbox_aggregates(("lon", "lat", "lon", "lat")),
        )
    )
    status = expr("""CASE WHEN feature_count = 0 THEN 'empty'
        WHEN unsupported > 0 THEN 'unsupported_crs' ELSE 'ok' END""")
    bbox_exprs = (
        when(status == "ok", col(bound)).alias(bound) for bound in BBOX_COLUMNS
    )
    bounds = aoi_stats.select(
        "aoi_id", status.alias("status"), "feature_count", *bbox_exprs
    )
    return bounds.withColumn("wkt", geometry.bbox_to_wkt())


def aoi_windows(features: DataFrame) -> DataFrame:
    """Return ``aoi_id`` and ``WINDOW_COLUMNS`` for every AOI that has a bounding box."""
    bboxes = aoi_bounds(features).where("status = 'ok'").select("aoi_id", *BBOX_COLUMNS)
    return bboxes.toDF("aoi_id", *WINDOW_COLUMNS)


def aoi_outlines(features: DataFrame) -> DataFrame:
    """Return the WGS84 ``polygons`` and ``BBOX_COLUMNS`` of each feature that can be reprojected."""
    return assemble_polygons(aoi_vertices(features), ["aoi_id", "feature_id"])


def assemble_polygons(vertices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rebuild nested ``polygons`` from ``lon`` and ``lat`` rows, reversing ``explode_vertices``.

    Each aggregated group is no larger than the row it was exploded from.
    """
    bbox_aggs = geometry.bbox_aggregates(("lon", "lat", "lon", "lat"))
    nested = repartition_across_cores(vertices, *keys).withColumn(
        "polygons", array("lon", "lat")
    )
    for depth in reversed(range(len(VERTEX_INDEX_COLUMNS))):
        sorted_parts = sort_array(
            collect_list(struct(VERTEX_INDEX_COLUMNS[depth], "polygons"))
        )
        nested = nested.groupBy(*keys, *VERTEX_INDEX_COLUMNS[:depth]).agg(
            sorted_parts["polygons"].alias("polygons"), *bbox_aggs
        )
        bbox_aggs = geometry.bbox_aggregates()
    return nested
