"""Tests for reading shapefiles and GeoJSON files as areas of interest (AOIs)."""

import json
import struct
from pathlib import Path

import pytest

from scenecat.operators import aoi
from scenecat.plans.ingest import aoi_shapefile_ingest
from scenecat.sources import areas, folders, shapefiles
from scenecat.sources.tables import Tables
from tests.builders import (
    LON_LAT_WKT,
    feature,
    rectangle,
    box_ring,
    sorted_rows,
    shapefile,
)

RECTANGLE_RINGS = [box_ring(0, 0, 1, 2)[::-1]]


def test_ingest_reports_status_per_upload_and_quarantines_invalid_files(
    spark, make_tables, workspace
):
    valid_shp = shapefile(RECTANGLE_RINGS, None, RECTANGLE_RINGS)
    # The corrupt files are synthetic test data.
    uploads = {
        "a.v2": (valid_shp, LON_LAT_WKT),
        "b": (shapefile([[[500000, 10000000]]]), 'PROJCS["WGS_1984_UTM_Zone_19S"]'),
        "c": (valid_shp[:-8], LON_LAT_WKT),
        "d": (b"not a shapefile", None),
        "e": (shapefile(RECTANGLE_RINGS, shape_type=3), LON_LAT_WKT),
        "f": (
            valid_shp[:148] + struct.pack("<i", 10**9) + valid_shp[152:],
            LON_LAT_WKT,
        ),
        "g": (valid_shp, None),
        "h": (valid_shp, 'PROJCS["WGS_1984_UTM_Zone_61N"]'),
        "i": (shapefile(None), LON_LAT_WKT),
    }
    rows = [dict(path=f"{name}.shp", content=shp) for name, (shp, _) in uploads.items()]
    rows += [
        dict(path=f"{name}.prj", content=wkt.encode())
        for name, (_, wkt) in uploads.items()
        if wkt
    ]
    rows += [
        dict(path="lonely.prj", content=b"\xff"),
        dict(path="upper.SHP", content=valid_shp),
    ]
    data_dir = make_tables(
        aoi_files=rows, aoi_features=[feature(9, "stored", None)]
    ).data_dir
    report_df = aoi_shapefile_ingest(spark, data_dir, workspace.location)
    assert sorted_rows(
        report_df.drop("path", "xmax", "ymin").where("status = 'ok'")
    ) == [
        ("ok", 4326, 2, 10, 0, 2),
        ("ok", 32719, 1, 1, -69, 0),
    ]
    assert sorted_rows(
        report_df.where("xmin IS NULL"), "path", "status", "epsg", "feature_count"
    ) == [
        ("c.shp", "corrupt", 4326, None),
        ("d.shp", "corrupt", None, None),
        ("e.shp", "corrupt", 4326, None),
        ("f.shp", "corrupt", 4326, None),
        ("g.shp", "no_crs", None, 2),
        ("h.shp", "unsupported_crs", None, 2),
        ("i.shp", "empty", 4326, 0),
    ]
    features_df = workspace.table("aoi_features").read()
    assert sorted_rows(features_df, "feature_id", "aoi_id") == [
        (10, "a.v2.shp"),
        (11, "a.v2.shp"),
        (12, "b.shp"),
    ]
    assert workspace.table("quarantine").read().count() == 7


def test_assigns_holes_to_enclosing_polygons(spark, tmp_path):
    outer_shell = box_ring(0, 0, 9, 9)[::-1]
    nested_shell = box_ring(3, 3, 6, 6)[::-1]
    outer_hole = box_ring(2, 2, 7, 7)
    nested_hole = box_ring(4, 4, 5, 5)
    upload_dir = tmp_path / "deep" / "er 2"
    upload_dir.mkdir(parents=True)
    (upload_dir / "a.shp").write_bytes(
        shapefile([outer_shell, nested_shell, outer_hole, nested_hole])
    )
    (upload_dir / "a.prj").write_text(LON_LAT_WKT)
    result = shapefiles.ingest_shapefiles(
        folders.read_uploads(spark, str(tmp_path)), first_feature_id=7
    )
    (row,) = result.features.collect()
    assert (row.feature_id, row.aoi_id) == (7, str(upload_dir / "a.shp"))
    assert json.loads(row.geometry)["coordinates"] == [
        [outer_shell, outer_hole],
        [nested_shell, nested_hole],
    ]


def test_reads_points_lines_and_zm_polygons_as_aois(spark, tmp_path):
    def build_single_record_shapefile(shape_type, struct_format, *values):
        content = struct.pack(f"<i{struct_format}", shape_type, *values)
        body = struct.pack(">ii", 1, len(content) // 2) + content
        header = struct.pack(">i20xi", 9994, 50 + len(body) // 2) + struct.pack(
            "<4xi64x", shape_type
        )
        return header + body

    file_contents = {
        f"{shape_type}.shp": shapefile(RECTANGLE_RINGS, shape_type=shape_type)
        for shape_type in (3, 15, 25, 31)
    }
    file_contents["1.shp"] = build_single_record_shapefile(1, "2d", 5, 6)
    file_contents["8.shp"] = build_single_record_shapefile(8, "32xi4d", 2, 5, 6, 7, 4)
    file_contents["line.json"] = (
        b'{"type": "LineString", "coordinates": [[3, 1], [2, 8]]}'
    )
    for name, content in file_contents.items():
        (tmp_path / name).write_bytes(content)
        (tmp_path / name).with_suffix(".prj").write_text(LON_LAT_WKT)
    paths_df = spark.createDataFrame(
        [(str(tmp_path / name),) for name in file_contents], ["aoi_id"]
    )
    bbox_rows = sorted_rows(aoi.aoi_windows(areas.read_areas(paths_df)))
    assert {Path(path).name: tuple(bbox) for path, *bbox in bbox_rows} == {
        **dict.fromkeys(["3.shp", "15.shp", "25.shp"], (0, 0, 1, 2)),
        **{"1.shp": (5, 6, 5, 6), "8.shp": (5, 4, 7, 6), "line.json": (2, 1, 3, 8)},
    }


def test_sample_bounding_boxes_match_shapefile_headers(spark, sample_dir):
    report_df = aoi_shapefile_ingest(spark, sample_dir).where(
        "status = 'ok' AND epsg = 4326"
    )
    rows = report_df.join(Tables(spark, sample_dir)["aoi_files"], "path").collect()
    assert rows
    for row in rows:
        header_bbox = struct.unpack_from("<4d", row.content, 36)
        assert (row.xmin, row.ymin, row.xmax, row.ymax) == pytest.approx(header_bbox)


def test_parses_geojson_feature_collection_feature_and_geometry(spark):
    geometry = json.loads(rectangle(0, 0, 1, 1))
    single_feature = {"type": "Feature", "geometry": geometry}
    crs = {"properties": {"name": "urn:ogc:def:crs:EPSG::32632"}}
    documents = {
        "a": {"features": [single_feature] * 2, "crs": crs},
        "b": single_feature,
        "c": geometry,
    }
    rows = [
        (name, json.dumps(document).encode()) for name, document in documents.items()
    ]
    features_df = areas.geojson_features(
        spark.createDataFrame(rows, "path string, content binary")
    )
    actual = [
        (*row[:2], json.loads(row[2]))
        for row in sorted_rows(features_df, "aoi_id", "epsg", "geometry")
    ]
    assert actual == [
        *[("a", 32632, geometry)] * 2,
        ("b", None, geometry),
        ("c", None, geometry),
    ]
