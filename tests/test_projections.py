"""Tests for coordinate reprojection, checked against published worked examples."""

import json

import pytest

from scenecat.client import Client
from scenecat.operators import aoi, reproject
from scenecat.plans.spatial import aoi_reproject_any_crs, grid_feature_reproject
from scenecat.sources.tables import SCHEMAS, Tables
from tests.builders import (
    LON_LAT_WKT,
    feature,
    polygon,
    product,
    rectangle,
    sorted_rows,
    values_of,
)

CLARKE_1866 = (6378206.4, 294.9786982)
BESSEL = (6377397.155, 299.15281)
WGS84 = (6378137, 298.257223563)
METERS_PER_US_FOOT = 1200 / 3937
METERS_PER_CLARKE_LINK = 0.201166195164


def dms_to_degrees(degrees, minutes=0, seconds=0.0):
    return degrees + minutes / 60 + seconds / 3600


def make_projected_wkt(method, ellipsoid, unit=1, datum='"D_WGS_1984"', **parameters):
    parameters_wkt = "".join(
        f'PARAMETER["{name}",{value}],' for name, value in parameters.items()
    )
    spheroid_wkt = 'SPHEROID["",{},{}]'.format(*ellipsoid)
    geogcs_wkt = (
        f'GEOGCS["",DATUM[{datum},{spheroid_wkt}],UNIT["Degree",0.0174532925199433]]'
    )
    return f'PROJCS["{method}",{geogcs_wkt},PROJECTION["{method}"],{parameters_wkt}UNIT["",{unit}]]'


def grid(lon, lat, easting=0, northing=0, scale=1, parallels=()):
    origin = dict(central_meridian=lon, latitude_of_origin=lat, scale_factor=scale)
    standard_parallels = {
        f"standard_parallel_{i}": value for i, value in enumerate(parallels, start=1)
    }
    return dict(
        false_easting=easting, false_northing=northing, **origin, **standard_parallels
    )


# Worked examples from IOGP Guidance Note 7-2; the Albers example is from Snyder.
PROJECTION_CASES = [
    (
        make_projected_wkt(
            "Transverse_Mercator",
            (6377563.396, 299.32496),
            **grid(-2, 49, 4e5, -1e5, 0.9996012717),
        ),
        (577274.99, 69740.50),
        (0.5, 50.5),
    ),
    (
        make_projected_wkt("Mercator_1SP", BESSEL, **grid(110, 0, 39e5, 9e5, 0.997)),
        (5009726.58, 569150.82),
        (120, -3),
    ),
    (
        make_projected_wkt(
            "Lambert_Conformal_Conic_2SP",
            CLARKE_1866,
            METERS_PER_US_FOOT,
            **grid(
                -99,
                dms_to_degrees(27, 50),
                2e6,
                parallels=(dms_to_degrees(28, 23), dms_to_degrees(30, 17)),
            ),
        ),
        (2963503.91, 254759.80),
        (-96, 28.5),
    ),
    (
        make_projected_wkt(
            "Lambert_Conformal_Conic_1SP", CLARKE_1866, **grid(-77, 18, 25e4, 15e4)
        ),
        (255966.58, 142493.51),
        (-dms_to_degrees(76, 56, 37.26), dms_to_degrees(17, 55, 55.80)),
    ),
    (
        make_projected_wkt(
            "Albers", CLARKE_1866, **grid(-96, 23, parallels=(29.5, 45.5))
        ),
        (1885472.7, 1535925.0),
        (-75, 35),
    ),
    (
        make_projected_wkt(
            "Lambert_Azimuthal_Equal_Area", WGS84, **grid(10, 52, 4321e3, 3210e3)
        ),
        (3962799.45, 2999718.85),
        (5, 50),
    ),
    (
        make_projected_wkt(
            "Polar_Stereographic", WGS84, **grid(0, 90, 2e6, 2e6, 0.994)
        ),
        (3320416.75, 632668.43),
        (44, 73),
    ),
    (
        make_projected_wkt("Polar_Stereographic", WGS84, **grid(70, -71, 6e6, 6e6)),
        (7255380.79, 7053389.56),
        (120, -75),
    ),
    (
        make_projected_wkt(
            "Oblique_Stereographic",
            BESSEL,
            **grid(
                dms_to_degrees(5, 23, 15.5),
                dms_to_degrees(52, 9, 22.178),
                155e3,
                463e3,
                0.9999079,
            ),
        ),
        (196105.283, 557057.739),
        (6, 53),
    ),
    (
        make_projected_wkt(
            "Cassini_Soldner",
            (6378293.645208759, 294.2606763692654),
            METERS_PER_CLARKE_LINK,
            **grid(-dms_to_degrees(61, 20), dms_to_degrees(10, 26, 30), 430e3, 325e3),
        ),
        (66644.94, 82536.22),
        (-62, 10),
    ),
]


def test_projections_reproduce_worked_examples(spark):
    rows = [
        (i, wkt, *map(float, point))
        for i, (wkt, point, _) in enumerate(PROJECTION_CASES)
    ]
    points_df = reproject.with_crs_parameters(
        spark.createDataFrame(rows, ["id", "wkt", "x", "y"])
    )
    unprojected_df = reproject.unproject(
        points_df.checkpoint(), values_of(points_df, "method")
    )
    actual = sorted_rows(
        unprojected_df.selectExpr("id", "degrees(lam) AS lon", "degrees(phi) AS lat")
    )
    for (_, *position), (wkt, _, expected) in zip(
        actual, PROJECTION_CASES, strict=True
    ):
        assert position == pytest.approx(expected, abs=2e-6), wkt


def test_national_grid_landmarks_reproject_to_known_wgs84_coordinates(spark):
    # The origins of the Swiss and Dutch grids, the Rigi, and the water tower at Caister.
    landmarks = [
        (2056, (2600000, 1200000), (7.43863242, 46.95108277)),
        (21781, (679520.05, 212273.44), (8.48530590, 47.05671753)),
        (28992, (155000, 463000), (5.38720621, 52.15517440)),
        (27700, (651409.903, 313177.270), (1.71605200, 52.65797860)),
    ]
    rows = [
        feature(i, "a", polygon([point]), epsg)
        for i, (epsg, point, _) in enumerate(landmarks)
    ]
    reprojected_df = reproject.reproject(
        reproject.with_wkt(spark.createDataFrame(rows, SCHEMAS["aoi_features"]))
    )
    for (_, *position), (epsg, _, expected) in zip(
        sorted_rows(reprojected_df, "feature_id", "xmin", "ymin"),
        landmarks,
        strict=True,
    ):
        assert position == pytest.approx(expected, abs=2e-5), epsg


def test_failed_reprojection_reports_status_and_excludes_aoi(spark):
    square = rectangle(0, 0, 1, 1)
    rows = [
        ("fine", 0, LON_LAT_WKT, square),
        ("fine", 1, LON_LAT_WKT, square[:-3]),
        ("mixed", 2, LON_LAT_WKT, square),
        ("mixed", 3, None, square),
        ("c", 4, make_projected_wkt("Bonne", WGS84), square),
        ("d", 5, make_projected_wkt("Mercator", BESSEL, datum='"D_Local"'), square),
        ("e", 6, LON_LAT_WKT, rectangle(0, 0, 1, 100)),
        ("f", 7, make_projected_wkt("Albers", WGS84), square),
        (
            "in grads",
            8,
            LON_LAT_WKT.replace("0.0174532925199433", "0.0157079632679490"),
            square,
        ),
    ]
    reprojected_df = reproject.reproject(
        spark.createDataFrame(rows, ["aoi_id", "feature_id", "wkt", "geometry"])
    )
    reprojected_df = reprojected_df.checkpoint()
    assert [
        status for _, status in sorted_rows(reprojected_df, "feature_id", "status")
    ] == [
        "ok",
        "unreadable_geometry",
        "ok",
        "unknown_crs",
        "unknown_projection",
        "unknown_datum",
        "off_the_globe",
        "off_the_globe",
        "unknown_projection",
    ]
    (_, first_geometry), (_, second_geometry) = sorted_rows(
        reproject.as_aoi_features(reprojected_df), "feature_id", "geometry"
    )
    assert (json.loads(first_geometry)["coordinates"], second_geometry) == (
        [json.loads(square)["coordinates"]],
        None,
    )


def test_general_reprojection_matches_aoi_outlines_and_supports_known_crs_codes(
    spark, sample_dir
):
    reprojected_df = aoi_reproject_any_crs(spark, sample_dir).checkpoint()
    outlines_df = aoi.aoi_outlines(Tables(spark, sample_dir)["aoi_features"])
    bbox_columns = ("feature_id", "xmin", "ymin", "xmax", "ymax")
    bounds_by_feature = {
        row[0]: row[1:] for row in sorted_rows(reprojected_df, *bbox_columns)
    }
    for feature_id, *bounds in sorted_rows(outlines_df, *bbox_columns):
        assert bounds_by_feature[feature_id] == pytest.approx(bounds, abs=1e-9)
    assert set(values_of(reprojected_df.where("crs_name IS NOT NULL"), "status")) <= {
        "ok",
        "unreadable_geometry",
    }


def test_aoi_bounds_aggregate_reprojected_vertices_of_all_features(spark):
    rows = [
        feature(1, "mixed", polygon([[500000, 4982950.400]]), 32632),
        feature(2, "mixed", polygon([[500000, 10000000]]), 32719),
        feature(3, "mixed", polygon([[1113194.908, 0]]), 3857),
        feature(4, "mixed", None, 2056),
        feature(5, "plain", rectangle(0.1, 0.2, 190.3, 0.4), None),
        feature(6, "polar", rectangle(0, 0, 1, 1), 32661),
        feature(7, "polar", rectangle(0, 0, 1, 1)),
        feature(8, "void", polygon()),
    ]
    bounds_df = aoi.aoi_bounds(
        spark.createDataFrame(rows, SCHEMAS["aoi_features"])
    ).drop("wkt")
    mixed_row, plain_row, polar_row, empty_row = sorted_rows(bounds_df)
    assert mixed_row == pytest.approx(("mixed", "ok", 3, -69, 0, 10, 45), abs=1e-7)
    assert plain_row == ("plain", "ok", 1, 0.1, 0.2, 190.3, 0.4)
    assert polar_row == ("polar", "unsupported_crs", 2, None, None, None, None)
    assert empty_row == ("void", "empty", 0, None, None, None, None)


def test_jobs_and_client_use_crs_definitions_table(spark, make_tables):
    datum = '"Deutsches_Hauptdreiecksnetz"'
    zone_3_wkt = make_projected_wkt(
        "Transverse_Mercator", BESSEL, datum=datum, **grid(9, 0, 3_500_000)
    )
    # The northing is the meridian arc to 50 degrees on Bessel; the datum is about 150 m off WGS84.
    point = [3_500_000, 5_540_279.54]
    expected = (8.99896, 49.99885)
    point_geojson = json.dumps({"type": "Point", "coordinates": point})
    tables = make_tables(
        crs_definitions=[
            dict(crs_code=31467, wkt=zone_3_wkt),
            dict(crs_code=2**40, wkt=zone_3_wkt[:-1]),
        ],
        aoi_features=[feature(1, "a", polygon([point]), 31467)],
        grid_features=[
            dict(
                feature_id=feature_id,
                aoi_id="g",
                crs_code=crs_code,
                geometry=point_geojson,
            )
            for feature_id, crs_code in enumerate([31467, 2**40, None])
        ],
        cdse_products=[
            product(1),
            product(2, footprint=rectangle(8.998, 49.998, 8.9995, 49.9995)),
        ],
    )
    (aoi_position,) = sorted_rows(
        aoi_reproject_any_crs(spark, tables.data_dir), "xmin", "ymin"
    )
    assert aoi_position == pytest.approx(expected, abs=5e-5)
    grid_rows = (
        grid_feature_reproject(spark, tables.data_dir).orderBy("feature_id").collect()
    )
    assert [row.status for row in grid_rows] == ["ok", "unknown_crs", "unknown_crs"]
    assert json.loads(grid_rows[0].geometry) == {
        "type": "Point",
        "coordinates": list(aoi_position),
    }

    aoi_df = spark.createDataFrame([(31467, point_geojson)], ["epsg", "geometry"])
    matches_df = Client(tables).find_sentinel("2024-01-01", "2024-02-01", aoi_df)
    assert values_of(matches_df, "source_pos") == [2]
