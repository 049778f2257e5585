"""Tests for search reports against hand-computed expected rows."""

from datetime import timedelta

import pytest

from scenecat.operators import cdse_search
from scenecat.plans import search as jobs
from scenecat.plans.sql import statement
from tests.builders import (
    NOON,
    day,
    landsat_id,
    product,
    rectangle,
    sorted_rows,
    s2_name,
    scene,
    search,
)
from tests.comparing import assert_matches_sql


@pytest.fixture
def versions_dir(make_tables):
    """Return a data directory with multiple product versions and one malformed product name.

    Orbit 2 has two baselines. Orbit 1 has two versions, one footprint containing the other.
    """
    return make_tables(
        cdse_products=[
            product(1, name=s2_name("N0400", ron="R002")),
            product(2, name=s2_name("N0450", ron="R002")),
            product(3, name=s2_name(ron="R001", processed="2")),
            product(
                4,
                name=s2_name(ron="R001", processed="1"),
                footprint=rectangle(0, 0, 1, 0.5),
            ),
            product(5, name="short"),
        ],
        searches=[
            search(1),
            search(2, filter_date=False),
            search(
                3, filter_baseline=False, filter_date=False, ron_list=["R002", None]
            ),
            search(4, max_cc=10),
        ],
    ).data_dir


def test_attrition_reports_counts_for_each_filter_stage(spark, versions_dir):
    assert sorted_rows(jobs.s2_filter_attrition(spark, versions_dir)) == [
        (1, "baseline", True, 4, 3, 1),
        (1, "footprint", True, 3, 2, 1),
        (1, "orbit", False, 2, 2, 0),
        (2, "baseline", True, 4, 3, 1),
        (2, "footprint", False, 3, 3, 0),
        (2, "orbit", False, 3, 3, 0),
        (3, "baseline", False, 4, 4, 0),
        (3, "footprint", False, 4, 4, 0),
        (3, "orbit", True, 4, 2, 2),
    ]


def test_results_are_sorted_by_name_scene_or_catalog_order(spark, versions_dir):
    ordered_df = jobs.cdse_result_order(spark, versions_dir)
    assert sorted_rows(ordered_df, "search_id", "position", "source_pos") == [
        *[(1, 0, 2), (1, 1, 3)],
        *[(2, 0, 3), (2, 1, 4), (2, 2, 2)],
        *[(3, 0, 1), (3, 1, 2)],
    ]


def test_service_result_limit_applies_per_target(spark, make_tables):
    data_dir = make_tables(
        cdse_products=[*map(product, range(1_000)), product(1_000, cloud_cover=50)],
        landsat_scenes=[*map(scene, range(10_002)), scene(-1, landsat_id("LE07"))],
        searches=[search(1), search(2, max_cc=50), search(3, "m2m")],
    ).data_dir
    grouped = jobs.search_result_cap(spark, data_dir).groupBy(
        "search_id", "target", "lost_count"
    )
    assert sorted_rows(grouped.max("hit_no", "source_pos").toDF(*"abcde")) == [
        (1, "S2MSI1C", 1, 1_000, 999),
        (2, "S2MSI1C", 0, 1_000, 999),
        (3, "landsat_etm_c2_l1", 0, 1, -1),
        (3, "landsat_ot_c2_l1", 2, 10_000, 9_999),
    ]


def test_sentinel_funnel_includes_unknown_cloud_cover_and_all_searches(
    spark, make_tables
):
    data_dir = make_tables(
        cdse_products=[
            product(1),
            product(2, name=s2_name(tile="T99ABC")),
            product(3, cloud_cover=None),
            product(4, cloud_cover=50),
        ],
        searches=[
            search(1, max_cc=50, tile_list=["32TPS"]),
            search(2, data_collection="S2MSI2A"),
            search(3, aoi_id="nowhere"),
            search(4, "m2m"),
        ],
    ).data_dir
    assert sorted_rows(jobs.cdse_search_funnel(spark, data_dir)) == [
        (1, 4, 2, 1),
        (2, 0, 0, 0),
        (3, 0, 0, 0),
    ]


def test_funnel_does_not_join_tile_searches_to_all_products(
    spark, make_tables, monkeypatch
):
    hit_dfs, cdse_hits = [], cdse_search.cdse_hits
    monkeypatch.setattr(
        cdse_search,
        "cdse_hits",
        lambda *a, **k: hit_dfs.append(cdse_hits(*a, **k)) or hit_dfs[-1],
    )
    clouds = [None, float("nan"), -0.5, 49.9, 50, 50.1]
    times = [NOON + timedelta(hours=hours) for hours in (-13, -12, 0, 12, 13)]
    products = [
        product(
            i,
            name=s2_name(tile=f"T{i:02}A"),
            cloud_cover=clouds[i % 6],
            sensing_time=time,
        )
        for i, time in enumerate(times * 6)
    ]
    searches = [
        search(i, tile_list=[f"T{i:02}A"], max_cc=50 + i % 2)
        | dict(date_start=day(i % 3 - 1), date_end=day(i % 4))
        for i in range(30)
    ]
    data_dir = make_tables(
        cdse_products=products, searches=[*searches, search(30)]
    ).data_dir
    funnel_df = jobs.cdse_search_funnel(spark, data_dir)
    assert_matches_sql(funnel_df, data_dir, statement("cdse_search_funnel"))
    assert hit_dfs[0].count() <= 3 * len(products)


@pytest.fixture
def scenes_dir(make_tables):
    return make_tables(
        landsat_scenes=[
            scene(1, landsat_id(), cloud_cover=50),
            scene(2, landsat_id(), cloud_cover=99),
            scene(3, landsat_id("LE07", tier="T2")),
            scene(4, landsat_id("LC09", "200001")),
            scene(5, "short"),
            scene(6, cloud_cover=-1),
            scene(7, cloud_cover=None),
        ],
        searches=[
            search(1, "m2m", max_cc=50, pathrow_list=["001034"], tier_list=["T1"]),
            search(2, "m2m", aoi_id="nowhere"),
        ],
    ).data_dir


def test_landsat_funnel_includes_unknown_cloud_cover_and_all_searches(
    spark, scenes_dir
):
    assert sorted_rows(jobs.landsat_search_funnel(spark, scenes_dir)) == [
        (1, 6, 4, 2, 1),
        (2, 0, 0, 0, 0),
    ]


def test_landsat_summary_includes_malformed_id_only_in_scene_count(spark, scenes_dir):
    assert sorted_rows(jobs.landsat_search_summary(spark, scenes_dir)) == [
        (1, 4, 3, "LC08,LC09,LE07", 2, "001034,200001"),
        (2, 0, 0, "", 0, ""),
    ]
