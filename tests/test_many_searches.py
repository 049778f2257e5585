"""With too many searches to broadcast, jobs shuffle little data and return the same results."""

import re

import pytest

from scenecat.operators import search_reports, skew
from scenecat.plans import downloads, streams
from scenecat.plans import search as searching
from scenecat.plans.sql import statement
from scenecat.session import materialize
from scenecat.streaming.runs import append_to
from scenecat.workflows.downloading import Downloader
from tests.builders import (
    day,
    feature,
    held,
    option,
    product,
    rectangle,
    replies,
    sorted_rows,
    s2_path,
    scene,
    search,
    sensed,
    values_of,
)
from tests.comparing import assert_matches_sql


@pytest.fixture(autouse=True)
def shuffled(monkeypatch):
    """Disable broadcast joins and capture the catalog rows shuffled to join with the searches."""
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    shuffled_dfs = {}
    original_join = skew.many_to_many_join

    def spy_join(df, *args):
        shuffled_dfs["products" if "footprint" in df.columns else "scenes"] = df
        return original_join(df, *args)

    monkeypatch.setattr(skew, "many_to_many_join", spy_join)
    return shuffled_dfs


@pytest.fixture
def crossroads(make_tables):
    """Build tables with a product, a scene and searches that all span the same four grid cells."""
    return make_tables(
        aoi_features=[feature(1, "middle", rectangle(-1, 1, 1, 3))],
        searches=[
            search(
                search_id,
                service,
                aoi_id="middle",
                outdir="/a",
                filter_date=search_id == 0,
            )
            for search_id, service in enumerate(["cdse", "cdse", "m2m"])
        ],
        cdse_products=[product(1, footprint=rectangle(-0.5, 1.5, 0.5, 2.5))],
        landsat_scenes=[scene(2, xmin=-0.5, ymin=1.5, xmax=0.5, ymax=2.5)],
        archive_inventory=[held(s2_path(1), outdir="/b")],
        download_options=[option("e2")],
        transfer_replies=replies("p1", 200),
    )


def test_copy_plan_shuffles_each_catalog_row_once(spark, crossroads, shuffled):
    copies = downloads.archive_local_copy_plan(spark, crossroads.data_dir)
    assert sorted_rows(copies) == [("/a", s2_path(1), "/b", 100, 2)]
    assert (shuffled["products"].count(), shuffled["scenes"].count()) == (1, 1)


def test_global_search_shuffles_only_matching_products(
    spark, make_tables, monkeypatch, shuffled
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 1_000)
    local_searches = [
        search(search_id, aoi_id="far", outdir="/a") for search_id in range(10)
    ]
    tables = make_tables(
        aoi_features=[feature(1, "far", rectangle(90, 0, 91, 1))],
        searches=[
            *local_searches,
            search(10, date_start=day(0), date_end=day(1), outdir="/a"),
        ],
        cdse_products=[sensed(1, 0), sensed(2, -1), sensed(3, 2)],
    )
    volume = downloads.download_volume_estimate(spark, tables.data_dir)
    assert sorted_rows(volume) == [("/a", "cdse", 1, 1, 1, 100, 0)]
    assert values_of(shuffled["products"], "source_pos") == [1]


def test_summary_shuffles_tiles_instead_of_names(
    spark, crossroads, monkeypatch, configure, capsys
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", -1)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    summary = searching.cdse_search_summary(spark, crossroads.data_dir)
    summary.explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput (.*search_id.*)", capsys.readouterr().out
    )
    assert exchange_inputs and not any(
        re.search(r"\bname#", columns) for columns in exchange_inputs
    )
    assert sorted_rows(summary) == [
        (search_id, "S2MSI1C", 1, 1, "T32TPS") for search_id in (0, 1)
    ]


def test_ordering_by_name_does_not_duplicate_name_in_sort_key(
    spark, crossroads, monkeypatch
):
    materialized_dfs = []
    monkeypatch.setattr(
        search_reports,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    ordered_df = searching.cdse_result_order(spark, crossroads.data_dir)
    assert sorted_rows(ordered_df) == [
        (search_id, 1, product(1)["name"], 0) for search_id in (0, 1)
    ]
    assert materialized_dfs[0].where("name = sort_key").isEmpty()


def test_filter_attrition_shuffles_each_product_once(spark, crossroads, shuffled):
    stages = searching.s2_filter_attrition(spark, crossroads.data_dir)
    assert_matches_sql(stages, crossroads.data_dir, statement("s2_filter_attrition"))
    assert shuffled["products"].count() == 1


def test_download_shuffles_each_product_once(spark, crossroads, shuffled):
    outcomes = downloads.s2_download(spark, crossroads.data_dir)
    assert sorted_rows(outcomes, "outdir", "rel_path", "status") == [
        ("/a", s2_path(1), "saved")
    ]
    assert shuffled["products"].count() == 1


def test_sync_shuffles_each_catalog_row_once(spark, crossroads, shuffled):
    inventory = downloads.archive_sync(spark, crossroads.data_dir)
    assert sorted_rows(inventory, "outdir", "change") == [
        ("/a", "added"),
        ("/b", "unchanged"),
    ]
    assert (shuffled["products"].count(), shuffled["scenes"].count()) == (1, 1)


def test_resumed_sync_does_not_reshuffle_products(
    spark, crossroads, shuffled, workspace
):
    Downloader(crossroads, workspace).sync_manifest()
    assert shuffled.pop("products").count() == 1
    inventory = downloads.archive_sync(spark, crossroads.data_dir, workspace.location)
    assert sorted_rows(inventory, "outdir", "change") == [
        ("/a", "added"),
        ("/b", "unchanged"),
    ]
    assert "products" not in shuffled


def test_fetch_plan_shuffles_each_product_once(spark, crossroads, shuffled):
    plan = downloads.s2_fetch_plan(spark, crossroads.data_dir)
    assert sorted_rows(plan, "search_id", "action") == [(0, "fetch"), (1, "fetch")]
    assert shuffled["products"].count() == 1


def test_alerts_shuffle_each_product_once(spark, crossroads, shuffled, workspace):
    alerts = streams.stream_search_alerts(spark, crossroads.data_dir)
    assert sorted_rows(alerts) == [(0, "p1", "/a"), (1, "p1", "/a")]
    shuffled_df = append_to(
        shuffled["products"].select("source_pos"), workspace, "moved"
    )
    assert shuffled_df.count() == 1


def test_result_cap_shuffles_each_catalog_row_once(spark, crossroads, shuffled):
    capped_df = searching.search_result_cap(spark, crossroads.data_dir)
    assert sorted_rows(capped_df, "search_id", "source_pos", "hit_no") == [
        (0, 1, 1),
        (1, 1, 1),
        (2, 2, 1),
    ]
    assert (shuffled["products"].count(), shuffled["scenes"].count()) == (1, 1)
