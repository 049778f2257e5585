"""Tests for spatial jobs on AOIs, footprints and scenes against hand-computed expected rows."""

import math
from datetime import date

import pytest

from scenecat.functions.dates import utc_date
from scenecat.functions.geometry import BBOX_COLUMNS, WINDOW_COLUMNS, bbox_aggregates
from scenecat.operators import dissolve, spatial_joins
from scenecat.operators.bundling import with_bundles
from scenecat.operators.tile_cover import greedy_set_cover
from scenecat.plans import spatial
from tests.builders import (
    day,
    feature,
    landsat_id,
    multipolygon,
    polygon,
    product,
    rectangle,
    box_ring,
    sorted_rows,
    scene,
    search,
    sensed,
)


def make_aoi_features(**bboxes):
    return [
        feature(i, name, rectangle(*bbox))
        for i, (name, bbox) in enumerate(bboxes.items())
    ]


def make_scene_with_bbox(source_pos, display_id, *bbox, **overrides):
    return scene(source_pos, display_id, **dict(zip(BBOX_COLUMNS, bbox)), **overrides)


@pytest.mark.parametrize("bundle_size", [spatial_joins.FOOTPRINTS_PER_BUNDLE, 1])
def test_aoi_join_uses_exact_footprint_geometry(
    spark, make_tables, monkeypatch, bundle_size
):
    monkeypatch.setattr(spatial_joins, "FOOTPRINTS_PER_BUNDLE", bundle_size)
    polygon_with_hole = polygon(box_ring(0, 0, 4, 4), box_ring(1, 1, 3, 3))
    multipart = multipolygon([box_ring(0, 0, 1, 1)], [box_ring(8, 0, 9, 1)])
    data_dir = make_tables(
        cdse_products=[
            product(1, footprint=polygon_with_hole),
            sensed(2, 1, footprint=polygon_with_hole),
            sensed(3, 2, footprint=polygon([[0, 0], [4, 0], [0, 4], [0, 0]])),
            sensed(4, 3, footprint=multipart, tile_id=None),
            sensed(5, 4, footprint=None),
        ],
        aoi_features=make_aoi_features(
            all=(-1, -1, 10, 10),
            between=(5, 0, 7, 1),
            corner=(4, 4, 5, 5),
            hole=(2.1, 2.1, 2.9, 2.9),
            piece=(9, 0, 10, 1),
        ),
    ).data_dir
    joined_df = spatial.cdse_aoi_join(spark, data_dir).drop("collection")
    date_columns = {name: utc_date(name) for name in ("first_sensing", "last_sensing")}
    assert sorted_rows(joined_df.withColumns(date_columns)) == [
        ("all", 4, 1, day(0), day(3)),
        ("corner", 2, 1, day(0), day(1)),
        ("piece", 1, 0, day(3), day(3)),
    ]


def test_dense_region_join_emits_one_row_per_bundle_not_per_footprint(spark):
    footprints = [(i, rectangle(i / 9_000, 0, 1, 1)) for i in range(1_000)]
    windows_df = (
        spark.range(50).selectExpr("id / 99", "0D", "1D", "1D").toDF(*WINDOW_COLUMNS)
    )
    footprints_df = spark.createDataFrame(footprints, "number int, footprint string")
    matches_df = spatial_joins._join_footprints_to_windows(
        footprints_df, [], windows_df
    )
    assert tuple(matches_df.selectExpr("count(*)", "sum(size(met))").first()) == (
        50 * 8,
        50_000,
    )


def test_scenes_are_counted_once_per_intersecting_aoi(spark, make_tables):
    data_dir = make_tables(
        landsat_scenes=[
            make_scene_with_bbox(1, landsat_id(), 0, 0, 1, 1),
            make_scene_with_bbox(2, landsat_id(), 0.5, 0, 2, 1, acquired=day(-1)),
            make_scene_with_bbox(3, landsat_id(tier="T2"), 1, 1, 2, 2, acquired=day(1)),
            make_scene_with_bbox(
                4, landsat_id(tier="RT"), 0, 0, 1, None, acquired=day(9)
            ),
            make_scene_with_bbox(5, "short", 0, 0, 1, 1),
        ],
        aoi_features=make_aoi_features(unit=(0, 0, 1, 1), far=(5, 5, 6, 6)),
    ).data_dir
    assert sorted_rows(spatial.landsat_aoi_join(spark, data_dir)) == [
        ("unit", "001034", 2, 1, day(-1), day(1))
    ]


def test_observation_calendar_counts_distinct_clear_days(spark, make_tables):
    data_dir = make_tables(
        cdse_products=[
            *(sensed(i, days) for i, days in enumerate([0, 0, 21, 22])),
            sensed(5, 2, cloud_cover=20),
            sensed(6, 3, footprint=polygon([[0, 0], [1, 0], [0, 1], [0, 0]])),
        ],
        landsat_scenes=[
            scene(i, acquired=day(i), cloud_cover=c) for i, c in enumerate([0, 9, -1])
        ],
        aoi_features=make_aoi_features(corner=(1, 1, 2, 2)),
    ).data_dir
    assert sorted_rows(spatial.aoi_observation_calendar(spark, data_dir)) == [
        ("corner", date(2024, 1, 1), 2, 2, 3),
        ("corner", date(2024, 2, 1), 1, 0, 1),
    ]


def test_coverage_of_aoi_geometry_and_bbox(spark, make_tables):
    data_dir = make_tables(
        cdse_products=[
            product(1, footprint=rectangle(-1, -1, 2, 1)),
            product(2, footprint=rectangle(1, 0, 3, 1)),
            sensed(3, 1, footprint=rectangle(3.5, 0, 9, 0.5)),
            sensed(4, 2, footprint=rectangle(4, 0, 5, 1)),
        ],
        aoi_features=[
            feature(1, "ends", rectangle(0, 0, 1, 1)),
            feature(2, "ends", rectangle(3, 0, 4, 1)),
            feature(3, "line", rectangle(0, 0, 0, 1)),
        ],
        searches=[search(1, aoi_id="ends"), search(2, aoi_id="line"), search(3)],
    ).data_dir
    assert sorted_rows(spatial.search_outline_coverage(spark, data_dir)) == [
        (1, 1, 0.5),
        (1, 2, 0),
        (1, 3, 0.125),
        (1, 4, 0),
        (2, 1, None),
    ]
    assert sorted_rows(spatial.search_daily_coverage(spark, data_dir)) == [
        (1, day(0), 2, 0.75),
        (1, day(1), 1, 0.0625),
        (1, day(2), 1, 0),
        (2, day(0), 1, None),
    ]


def test_dissolve_limits_group_size_for_long_footprint_strip(spark, monkeypatch):
    group_sizes, original_merge = [], dissolve._merge

    def merge_spy(df, keys):
        group_sizes.append(
            df.groupBy(*keys).count().groupBy().max("count").first()[0] or 0
        )
        return original_merge(df, keys)

    def make_disc(y):
        angles = (math.tau * (vertex % 100) / 100 for vertex in range(101))
        return polygon(
            [[10 + 0.01 * math.cos(a), y + 0.01 * math.sin(a)] for a in angles]
        )

    monkeypatch.setattr(dissolve, "_merge", merge_spy)
    df = spark.createDataFrame(
        [(0, make_disc(i * 0.03)) for i in range(2_000)], ["id", "footprint"]
    )
    disc_area = 50 * 0.01**2 * math.sin(math.tau / 100)
    assert sorted_rows(dissolve.covered_areas(df, ["id"])) == [
        (0, pytest.approx(2_000 * disc_area))
    ]
    assert max(group_sizes) <= dissolve.MAX_SHAPES_PER_ROW


def test_cross_sensor_pairs_rank_by_time_gap_then_cloud_cover_then_position(
    spark, make_tables
):
    candidates = [(3, 0), (-1, 9), (-1, 5), (1, 5), (4, 0), (0, 20), (0, None)]
    data_dir = make_tables(
        cdse_products=[
            sensed(i, days, cloud_cover=c) for i, (days, c) in enumerate(candidates)
        ],
        landsat_scenes=[
            make_scene_with_bbox(1, "touches", 1, 1, 2, 2),
            make_scene_with_bbox(2, "apart", 5, 5, 6, 6),
            scene(3, cloud_cover=-1),
            scene(4, xmin=None),
        ],
    ).data_dir
    assert sorted_rows(spatial.cross_sensor_pairs(spark, data_dir)) == [
        (1, "touches", 4, 2, -1),
        (2, "apart", 0, None, None),
    ]


def test_crosswalk_requires_positive_overlap_area(spark, make_tables):
    data_dir = make_tables(
        cdse_products=[
            product(1),
            product(2, footprint=rectangle(1, 1, 2, 2)),
            product(3, footprint=""),
        ],
        landsat_scenes=[
            make_scene_with_bbox(1, landsat_id(), 1, 1, 2, 2),
            make_scene_with_bbox(2, landsat_id(), 4, 2, 5, 3),
            make_scene_with_bbox(3, landsat_id(), -9, -9, 9, None),
            make_scene_with_bbox(4, landsat_id(pathrow="edge"), 2, 0, 3, 2),
        ],
    ).data_dir
    assert sorted_rows(spatial.tile_pathrow_crosswalk(spark, data_dir)) == [
        ("32TPS", "001034", 0.25, 0.125)
    ]


def test_set_cover_job_count_is_independent_of_tied_tile_chain_length(
    spark, count_jobs
):
    def check_cover(length):
        tiles_expr = (
            "array(format_string('%04d', id), format_string('%04d', id + 1)) AS tiles"
        )
        regions_df = spark.range(length).selectExpr(
            "'a' AS aoi_id", tiles_expr, "1L AS points"
        )
        assert sorted_rows(greedy_set_cover(regions_df)) == [
            ("a", f"{i:04d}", 2) for i in range(1, length, 2)
        ]

    assert (
        count_jobs(lambda: check_cover(20)) == count_jobs(lambda: check_cover(200)) <= 2
    )


def test_spatial_bundling_prunes_most_boxes_in_dense_region(spark):
    df = spark.range(4_100).selectExpr(
        "id", "id < 4000 AS busy", "rand(1) xmin", "rand(2) ymin"
    )
    df = df.selectExpr("*", "xmin + 0.05 AS xmax", "ymin + 0.05 AS ymax")
    bundled_df = with_bundles(df, ["busy"], 100)
    sizes_df = bundled_df.groupBy("busy", "bundle").count()
    assert sorted_rows(sizes_df, "busy", "count") == [(False, 100)] + [(True, 100)] * 40

    def count_candidate_boxes(bundle_col):
        extents = bundled_df.where("busy").groupBy(bundle_col).agg(*bbox_aggregates())
        return (
            100
            * extents.where(
                "greatest(xmin, ymin) < 0.5 AND least(xmax, ymax) > 0.4"
            ).count()
        )

    assert (
        count_candidate_boxes("bundle") <= count_candidate_boxes(bundled_df.id % 40) / 5
    )


def test_aois_cluster_by_individual_bbox_including_corner_contact(spark, make_tables):
    aois = make_aoi_features(
        b=(0, 0, 2, 2), a=(2, 2, 4, 4), Z=(4, 4, 6, 6), inside=(0, 4, 1, 5)
    )
    data_dir = make_tables(aoi_features=[*aois, feature(9, "void", None)]).data_dir
    assert sorted_rows(spatial.aoi_overlap_clusters(spark, data_dir)) == [
        *((name, "Z", 3, 0, 0, 6, 6) for name in "Zab"),
        ("inside", "inside", 1, 0, 4, 1, 5),
    ]


def test_mosaics_connect_only_clear_products_from_same_overpass(spark, make_tables):
    strip = [
        product(i, footprint=rectangle(i, 0, i + 1, 1), tile_id=f"T{i}")
        for i in range(5)
    ]
    strip[1]["tile_id"], strip[3]["cloud_cover"] = None, 20
    full_extent = rectangle(0, 0, 5, 1)
    others = [
        sensed(5, 1, footprint=full_extent),
        product(6, footprint=full_extent, cloud_cover=None),
    ]
    data_dir = make_tables(
        cdse_products=[*strip, *others, product(7, footprint=None)]
    ).data_dir
    assert sorted_rows(spatial.s2_clear_mosaics(spark, data_dir)) == [
        *((source_pos, 0, 3, 2) for source_pos in range(3)),
        (4, 4, 1, 1),
        (5, 5, 1, 1),
    ]
