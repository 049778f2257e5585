"""Read uploaded shapefiles and their ``.prj`` sidecar files into AOI features.

The binary layout follows the ESRI Shapefile Technical Description (1998).
"""

import json
import struct
from collections.abc import Container, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    decode,
    expr,
    regexp_extract,
    regexp_replace,
    when,
)

from scenecat.functions.geometry import BBOX_COLUMNS
from scenecat.operators import aoi
from scenecat.operators.ranking import number_rows
from scenecat.session import materialize

_FILE_CODE = 9994
_HEADER_BYTES = 100
_NULL_SHAPE = 0

# Shape type codes for the 2D, Z and M variants. Z and M values are stored after the XY points.
_POINT_TYPES = (1, 11, 21)
_LINE_TYPES = (3, 13, 23)
_POLYGON_TYPES = (5, 15, 25)
_MULTIPOINT_TYPES = (8, 18, 28)
PLAIN_POLYGON_TYPES = _POLYGON_TYPES[:1]
ALL_SHAPE_TYPES = (*_POINT_TYPES, *_LINE_TYPES, *_POLYGON_TYPES, *_MULTIPOINT_TYPES)


class ShapefileIngestResult(NamedTuple):
    """A per-file report (status, counts, bounding box), valid features and quarantined files."""

    report: DataFrame
    features: DataFrame
    quarantine: DataFrame


def decode_shapefiles(uploads: DataFrame, shape_types: Container[int]) -> DataFrame:
    """Decode each ``.shp`` into a row of GeoJSON ``geometries``, ``vertex_count`` and ``wkt``.

    ``uploads`` must have ``path`` and ``content`` columns; ``wkt`` comes from the matching
    ``.prj``. Geometries are null if the file is corrupt or its type is not in ``shape_types``.
    """
    shp_df = uploads.where(col("path").endswith(".shp")).select("path", "content")
    decoded_df = shp_df.mapInArrow(
        partial(_decode_batches, shape_types=shape_types),
        "path string, geometries array<string>, vertex_count bigint",
    )
    prj_df = uploads.where(col("path").endswith(".prj")).select(
        regexp_replace("path", r"\.prj\z", ".shp").alias("path"),
        decode("content", "ISO-8859-1").alias("wkt"),
    )
    return decoded_df.join(prj_df, "path", "left")


def shapefile_features(uploads: DataFrame) -> DataFrame:
    """Return the features of all readable shapefiles in the ``operators.reproject`` input schema.

    ``feature_id`` counts down from -1 within each file to avoid colliding with stored feature IDs.
    """
    features_df = decode_shapefiles(uploads, ALL_SHAPE_TYPES).selectExpr(
        "*", "posexplode(geometries) AS (no, geometry)"
    )
    return features_df.selectExpr(
        "path AS aoi_id", "-1L - no AS feature_id", "wkt", "geometry"
    )


def ingest_shapefiles(
    uploads: DataFrame, first_feature_id: int = 0
) -> ShapefileIngestResult:
    """Validate uploaded shapefiles and assign IDs to valid features from ``first_feature_id``.

    The status is ``corrupt``, ``no_crs``, ``unsupported_crs``, ``empty`` or ``ok``. A file
    without a CRS is rejected because its coordinates cannot be interpreted.
    """
    status_sql = """CASE WHEN geometries IS NULL THEN 'corrupt' WHEN wkt IS NULL THEN 'no_crs'
        WHEN epsg IS NULL THEN 'unsupported_crs' WHEN vertex_count = 0 THEN 'empty' ELSE 'ok' END"""
    decoded_df = decode_shapefiles(uploads, PLAIN_POLYGON_TYPES)
    with_epsg_df = decoded_df.withColumn("epsg", epsg_from_wkt(col("wkt")))
    validated_df = materialize(with_epsg_df.withColumn("status", expr(status_sql)))
    features_df = validated_df.where("status = 'ok'").selectExpr(
        "path AS aoi_id", "epsg", "posexplode(geometries) AS (feature_no, geometry)"
    )
    bounds_df = aoi.aoi_bounds(features_df).selectExpr("aoi_id AS path", *BBOX_COLUMNS)
    report_df = validated_df.join(bounds_df, "path", "left").selectExpr(
        "path",
        "status",
        "epsg",
        "bigint(array_size(geometries)) AS feature_count",
        "vertex_count",
        *BBOX_COLUMNS,
    )
    numbered_df = number_rows(features_df, [], ["aoi_id", "feature_no"]).selectExpr(
        f"position + {first_feature_id} AS feature_id", "aoi_id", "epsg", "geometry"
    )
    return ShapefileIngestResult(
        report_df,
        numbered_df,
        validated_df.where("status != 'ok'").select("path", "status", "wkt"),
    )


def epsg_from_wkt(wkt: Column) -> Column:
    """Return the EPSG code for the leading CRS name in an ESRI WKT, or null if unsupported."""
    crs_name = regexp_extract(wkt, '"([^"]*)"', 1)
    zone = regexp_extract(crs_name, r"^WGS_1984_UTM_Zone_(\d\d?)[NS]\z", 1).try_cast(
        "int"
    )
    utm_base_code = when(crs_name.endswith("N"), aoi.UTM_NORTH).otherwise(aoi.UTM_SOUTH)
    return (
        when(crs_name == "GCS_WGS_1984", aoi.LON_LAT)
        .when(crs_name == "WGS_1984_Web_Mercator_Auxiliary_Sphere", aoi.WEB_MERCATOR)
        .when(zone.between(1, aoi.UTM_ZONES), utm_base_code + zone)
    )


def _decode_batches(
    batches: Iterable[pa.RecordBatch], shape_types: Container[int]
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {
            "path": pa.string(),
            "geometries": pa.list_(pa.string()),
            "vertex_count": pa.int64(),
        }
    )
    for batch in batches:
        rows = [
            row | _decode_shapefile(row["content"], shape_types)
            for row in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(rows, schema)


def _decode_shapefile(content: bytes, shape_types: Container[int]) -> dict:
    try:
        features = list(_iter_records(content, shape_types))
    except (ValueError, struct.error):
        return {}
    return {
        "geometries": [_to_geojson(*feature) for feature in features],
        "vertex_count": sum(len(part) for _, parts in features for part in parts),
    }


def _iter_records(
    content: bytes, shape_types: Container[int]
) -> Iterator[tuple[int, list]]:
    """Yield the shape type and parts of each non-null record. Lengths are in 16-bit words."""
    file_code, length_words = struct.unpack_from(">i20xi", content)
    (file_type,) = struct.unpack_from("<32xi64x", content)
    if (
        file_code != _FILE_CODE
        or 2 * length_words != len(content)
        or file_type not in shape_types
    ):
        raise ValueError("not a whole shapefile of such a type")
    end = _HEADER_BYTES
    while end < len(content):
        (length_words,) = struct.unpack_from(">4xI", content, end)
        start, end = end + 8, end + 8 + 2 * length_words
        record = content[start:end]
        (shape_type,) = struct.unpack_from("<i", record)
        if end > len(content) or shape_type not in (_NULL_SHAPE, file_type):
            raise ValueError("broken record")
        if shape_type != _NULL_SHAPE:
            yield shape_type, _parse_parts(record, shape_type)


def _parse_parts(record: bytes, shape_type: int) -> list[np.ndarray]:
    if shape_type in _POINT_TYPES:
        part_starts, point_count, offset = np.zeros(1, int), 1, 4
    elif shape_type in _MULTIPOINT_TYPES:
        part_starts, (point_count,), offset = (
            np.zeros(1, int),
            struct.unpack_from("<36xI", record),
            40,
        )
    else:
        part_count, point_count = struct.unpack_from("<36xII", record)
        part_starts, offset = (
            np.frombuffer(record, "<i4", part_count, 44),
            44 + 4 * part_count,
        )
    points = np.frombuffer(record, "<f8", 2 * point_count, offset).reshape(-1, 2)
    if (
        not np.isfinite(points).all()
        or (np.diff(part_starts, prepend=0, append=point_count) < 0).any()
    ):
        raise ValueError("broken shape")
    return [part for part in np.split(points, part_starts[1:]) if len(part)]


def _to_geojson(shape_type: int, parts: list[np.ndarray]) -> str:
    if shape_type in _POLYGON_TYPES:
        geometry_type, coordinates = _nest_rings(parts)
    elif shape_type in _LINE_TYPES:
        geometry_type = "MultiLineString"
        coordinates = [part.tolist() for part in parts]
    else:
        geometry_type = "MultiPoint"
        coordinates = [point for part in parts for point in part.tolist()]
    return json.dumps(
        {"type": geometry_type, "coordinates": coordinates}, separators=(",", ":")
    )


def _nest_rings(rings: list[np.ndarray]) -> tuple[str, list]:
    """Group rings into polygons, assigning each hole to the smallest clockwise ring around it."""
    signed_areas = [np.trapezoid(ring[:, 1], ring[:, 0]) for ring in rings]
    polygons = {i: [ring] for i, ring in enumerate(rings) if signed_areas[i] >= 0}
    exterior_indices = sorted(polygons, key=signed_areas.__getitem__)
    for i, ring in enumerate(rings):
        if signed_areas[i] < 0:
            parent_index = next(
                (
                    j
                    for j in exterior_indices
                    if _ring_contains_point(rings[j], ring[:2].mean(axis=0))
                ),
                i,
            )
            polygons.setdefault(parent_index, []).append(ring)
    coordinates = [[ring.tolist() for ring in polygons[i]] for i in sorted(polygons)]
    return (
        ("Polygon", coordinates[0])
        if len(coordinates) == 1
        else ("MultiPolygon", coordinates)
    )


def _ring_contains_point(ring: np.ndarray, point: np.ndarray) -> bool:
    """Test containment with the even-odd rule, translating the ring so ``point`` is the origin."""
    (ax, ay), (bx, by) = (ring[:-1] - point).T, (ring[1:] - point).T
    crossings = ((ay > 0) != (by > 0)) & ((ax * by - ay * bx > 0) == (by > ay))
    return bool(crossings.sum() % 2)
