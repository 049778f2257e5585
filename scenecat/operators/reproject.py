"""Reproject features from national grids and other datums, so that any AOI can be searched.

``operators.aoi`` handles the common coordinate systems inline. This module covers the general case:
each feature's CRS is data, and its vertices are transformed with that projection's formulas.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, get_json_object, isnan, when

from scenecat.functions import projections
from scenecat.functions.evaluation import once
from scenecat.functions.geometry import BBOX_COLUMNS, NESTING_DEPTHS, parse_geometry
from scenecat.operators import aoi
from scenecat.operators.skew import broadcast_if_small, lookup
from scenecat.session import materialize
from scenecat.sources.coordinate_systems import (
    PROJECTION_METHODS,
    builtin_definitions,
    with_crs_parameters,
)

_FEATURE_KEY = ["aoi_id", "feature_id"]


def with_wkt(features: DataFrame, definitions: DataFrame | None = None) -> DataFrame:
    """Replace the ``epsg`` code with its ``wkt``; a null code defaults to longitude and latitude.

    ``definitions (crs_code, wkt)`` can add any CRS, and take precedence over the built-in ones.
    """
    crs_lookup = builtin_definitions(features.sparkSession)
    if definitions is not None:
        overrides = definitions.select(col("crs_code").alias("epsg"), "wkt")
        crs_lookup = overrides.union(crs_lookup.join(overrides, "epsg", "left_anti"))
    with_epsg = features.fillna({"epsg": aoi.LON_LAT})
    return lookup(with_epsg, broadcast_if_small(crs_lookup), ["epsg"], "left").drop(
        "epsg"
    )


def reproject(features: DataFrame) -> DataFrame:
    """Convert features ``(aoi_id, feature_id, wkt, geometry)`` to WGS84 GeoJSON with ``BBOX_COLUMNS``.

    Points and lines keep their type, and polygons become a MultiPolygon.
    ``status`` is ``ok``, or the reason the geometry and bounding box are null:
    ``unreadable_geometry``, ``unknown_crs``, ``unknown_projection``, ``unknown_datum`` or
    ``off_the_globe``.
    """
    crs_params = materialize(with_crs_parameters(features.select("wkt").distinct()))
    status = (
        when(col("polygons").isNull(), "unreadable_geometry")
        .when(expr("a IS NULL OR unit IS NULL"), "unknown_crs")
        .when(
            ~col("method").isin(*PROJECTION_METHODS).eqNullSafe(True),
            "unknown_projection",
        )
        .when(col("shift").isNull(), "unknown_datum")
        .otherwise("ok")
    )
    geometry_type = get_json_object("geometry", "$.type")
    parsed = features.withColumns(
        {"polygons": once(parse_geometry("geometry")), "kind": geometry_type}
    )
    validated = lookup(parsed, broadcast_if_small(crs_params), ["wkt"], "left").drop(
        "wkt", "geometry"
    )
    validated = materialize(validated.withColumn("status", status))

    used_methods = (
        crs_params.where(col("method").isin(*PROJECTION_METHODS))
        .select("method")
        .distinct()
        .collect()
    )
    points = aoi.explode_vertices(validated.where("status = 'ok'"))
    vertices = _to_wgs84(unproject(points, [row.method for row in used_methods]))
    polygons = aoi.assemble_polygons(vertices, _FEATURE_KEY)
    valid_polygons = polygons.where(~isnan("xmax"))
    return (
        validated.drop("polygons")
        .join(valid_polygons, _FEATURE_KEY, "left")
        .selectExpr(
            *_FEATURE_KEY,
            "crs_name",
            "if(status = 'ok' AND polygons IS NULL, 'off_the_globe', status) AS status",
            f"{_geojson_sql()} AS geometry",
            *BBOX_COLUMNS,
        )
    )


def as_aoi_features(reprojected: DataFrame) -> DataFrame:
    """Convert the output of ``reproject`` to the ``aoi_features`` schema.

    An AOI is dropped entirely if any of its readable features could not be reprojected, so that it
    is rejected rather than searched with a bounding box that is too small. Points and lines are
    replaced with their bounding box polygon.
    """
    failed_aois = reprojected.where(
        "status NOT IN ('ok', 'unreadable_geometry')"
    ).select("aoi_id")
    retained_features = lookup(
        reprojected, failed_aois.distinct(), ["aoi_id"], "left_anti"
    )
    corners = (
        "array(xmin, ymin), array(xmax, ymin), array(xmax, ymax), array(xmin, ymax)"
    )
    bbox_sql = f"struct('Polygon' AS type, array(array({corners}, array(xmin, ymin))) AS coordinates)"
    geometry_sql = f"if(NOT contains(geometry, 'Polygon'), to_json({bbox_sql}), geometry) AS geometry"
    return retained_features.selectExpr(
        "feature_id", "aoi_id", f"{aoi.LON_LAT} AS epsg", geometry_sql
    )


def unproject(points: DataFrame, methods: Iterable[str]) -> DataFrame:
    """Add ``lam`` and ``phi``, in the source datum, from each point's ``x``, ``y`` and CRS parameters."""

    def unproject_with_method(method: str) -> DataFrame:
        chain = {
            "de": "(x - false_easting) * unit",
            "dn": "(y - false_northing) * unit",
            **PROJECTION_METHODS[method],
            "lam": "lam0 + dlam",
        }
        method_points = points.where(col("method") == method)
        return projections.apply_chain(method_points, chain).select(
            *points.columns, "lam", "phi"
        )

    return reduce(
        DataFrame.union, map(unproject_with_method, sorted({"geographic", *methods}))
    )


def _geojson_sql() -> str:
    """Build SQL that serializes to GeoJSON, undoing the nesting of ``parse_geometry`` per ``kind``."""

    def serialize_sql(geometry_type: str) -> str:
        coordinates = "polygons" + "[0]" * (4 - NESTING_DEPTHS[geometry_type])
        return f"""'{{"type":"{geometry_type}","coordinates":' || to_json({coordinates}) || '}}'"""

    when_clauses = (
        f"WHEN '{kind}' THEN {serialize_sql(kind)}"
        for kind in NESTING_DEPTHS
        if "Polygon" not in kind
    )
    return (
        f"CASE kind {' '.join(when_clauses)} ELSE {serialize_sql('MultiPolygon')} END"
    )


def _to_wgs84(points: DataFrame) -> DataFrame:
    """Add ``lon`` and ``lat`` to ten decimals. Out-of-range points get a NaN ``lon``, which sorts last."""
    in_range = "abs(degrees(phi)) < 90.000001 AND abs(lam) < 2 * pi()"
    lon = "degrees(lam + pmod(wgs_lam - lam + pi(), 2 * pi()) - pi())"
    chain = {
        **projections.DATUM_SHIFT,
        "unwrapped": f"if({in_range}, {lon}, double('NaN'))",
        "lon": f"rint({projections.wrap_longitude_sql('unwrapped')} * 1e10) / 1e10",
        "lat": "rint(degrees(wgs_phi) * 1e10) / 1e10",
    }
    return projections.apply_chain(points, chain)
