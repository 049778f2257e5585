"""Tests that searches and downloads shuffle only the rows a join can affect."""

import pytest

from scenecat.operators import fetch, skew
from scenecat.plans import downloads, streams
from scenecat.plans import search as searching
from scenecat.plans.sql import statement
from scenecat.sinks import hosts
from scenecat.workflows import downloading
from tests.builders import (
    feature,
    held,
    product,
    rectangle,
    replies,
    sorted_rows,
    s2_name,
    s2_path,
    scene,
    search,
    values_of,
)
from tests.comparing import assert_matches_sql


@pytest.fixture
def wordy_searches(make_tables):
    """Build tables with one matching search per service, each with a 5,000-byte AOI ID."""
    aoi_id = "a" * 5_000
    return make_tables(
        aoi_features=[feature(1, aoi_id, rectangle(0, 0, 1, 1))],
        searches=[
            search(search_id, service, aoi_id=aoi_id, outdir="/a")
            for search_id, service in enumerate(["cdse", "m2m"])
        ],
        cdse_products=[product(1, footprint=rectangle(0, 0, 1, 1))],
        landsat_scenes=[scene(2, xmin=0.0, ymin=0.0, xmax=1.0, ymax=1.0)],
    )


@pytest.fixture
def catalog_stays(monkeypatch):
    """Record, for each catalog join, whether the searches fit a 4,000-byte broadcast limit."""
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 4_000)
    fits_broadcast = []
    original_join = skew.many_to_many_join

    def spy_join(left_df, right_df, join_keys, size_bytes):
        fits_broadcast.append(size_bytes <= skew.MAX_BROADCAST_BYTES)
        return original_join(left_df, right_df, join_keys, size_bytes)

    monkeypatch.setattr(skew, "many_to_many_join", spy_join)
    return fits_broadcast


def capture_lookup_inputs(monkeypatch, module):
    """Record the left and right DataFrames of each ``lookup`` call made by ``module``."""
    inputs, lookup = [], skew.lookup
    monkeypatch.setattr(
        module, "lookup", lambda *args: inputs.append(args[:2]) or lookup(*args)
    )
    return inputs


def test_hits_not_dropped_by_any_rule_bypass_joins(spark, make_tables, monkeypatch):
    duplicates = [product(i, name=s2_name(f"N{i}", "A")) for i in (1, 2)]
    unique_products = [product(i, name=s2_name("N1", f"T{i}")) for i in range(3, 9)]
    tables = make_tables(
        cdse_products=duplicates + unique_products, searches=[search(0)]
    )
    lookup_inputs = capture_lookup_inputs(monkeypatch, skew)
    stages = searching.s2_filter_attrition(spark, tables.data_dir)
    assert_matches_sql(stages, tables.data_dir, statement("s2_filter_attrition"))
    assert {
        pos for left_df, _ in lookup_inputs for pos in values_of(left_df, "source_pos")
    } == {1}


def test_attrition_broadcast_size_excludes_unused_columns(
    spark, wordy_searches, catalog_stays
):
    stages = searching.s2_filter_attrition(spark, wordy_searches.data_dir)
    assert values_of(stages, "rows_after") == [1, 1, 1]
    assert catalog_stays == [True]


def test_download_filters_replies_without_shuffle(
    spark, make_tables, monkeypatch, configure, plan_of
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    reply_dfs, original = [], hosts.with_replies
    monkeypatch.setattr(
        hosts, "with_replies", lambda m, r, k: reply_dfs.append(r) or original(m, r, k)
    )
    tables = make_tables(
        searches=[search(0, outdir="/a")],
        cdse_products=[product(1)],
        transfer_replies=[*replies("p1", 503, 200), *replies("p2", 200)],
    )
    outcomes = downloads.s2_download(spark, tables.data_dir)
    assert sorted_rows(outcomes, "rel_path", "status", "tries") == [
        (s2_path(1), "saved", 2)
    ]
    assert values_of(reply_dfs[0], "source_ref") == ["p1", "p1"]
    assert "Exchange hashpartitioning" not in plan_of(reply_dfs[0])


def test_sync_broadcast_size_excludes_unused_columns(
    spark, wordy_searches, catalog_stays
):
    downloads.archive_sync(spark, wordy_searches.data_dir)
    assert catalog_stays == [True, True]


def test_inventory_join_is_prefiltered_to_candidate_matches(
    spark, make_tables, monkeypatch
):
    tables = make_tables(
        searches=[search(0, outdir="/a"), search(1, outdir="/b")],
        cdse_products=[product(i) for i in range(1, 5)],
        archive_inventory=[
            held(s2_path(i), outdir=outdir)
            for i, outdir in ((1, "/a"), (2, "/b"), (5, "/a"))
        ],
    )
    lookup_inputs = capture_lookup_inputs(monkeypatch, fetch)
    plan = downloads.s2_fetch_plan(spark, tables.data_dir)
    assert_matches_sql(plan, tables.data_dir, statement("s2_fetch_plan"))
    assert values_of(plan, "action") == ["fetch"] * 6 + ["held"] * 2
    ((results, inventory),) = lookup_inputs
    assert sorted_rows(results, "search_id", "source_pos") == [(0, 1), (1, 2)]
    assert sorted_rows(inventory, "outdir", "rel_path") == [
        ("/a", s2_path(1)),
        ("/b", s2_path(2)),
    ]


def test_resumed_sync_looks_up_only_saved_files(
    spark, make_tables, monkeypatch, workspace
):
    other_files = [held(s2_path(i), outdir="/a") for i in range(3, 9)]
    tables = make_tables(
        searches=[search(0, outdir="/a")],
        cdse_products=[product(1), product(2)],
        archive_inventory=[
            held(s2_path(1), outdir="/a") | {"size_bytes": 0},
            *other_files,
        ],
        transfer_replies=[*replies("p1", 200), *replies("p2", 200)],
    )
    interrupted = downloading.Downloader(tables, workspace)
    interrupted.transfer(interrupted.sync_manifest().where("source_ref = 'p1'"))
    lookup_inputs = capture_lookup_inputs(monkeypatch, downloading)
    inventory = downloads.archive_sync(spark, tables.data_dir, workspace.location)
    assert values_of(inventory, "change") == ["added", "replaced", *["unchanged"] * 6]
    assert [values_of(right_df, "rel_path") for _, right_df in lookup_inputs] == [
        [s2_path(1)]
    ]


def test_alerts_broadcast_size_excludes_unused_columns(
    spark, wordy_searches, catalog_stays
):
    alerts = streams.stream_search_alerts(spark, wordy_searches.data_dir)
    assert sorted_rows(alerts) == [(0, "p1", "/a")]
    assert catalog_stays == [True]


def test_result_cap_broadcast_size_excludes_unused_columns(
    spark, wordy_searches, catalog_stays
):
    capped = searching.search_result_cap(spark, wordy_searches.data_dir)
    assert sorted_rows(capped, "search_id", "source_pos", "hit_no") == [
        (0, 1, 1),
        (1, 2, 1),
    ]
    assert catalog_stays == [True, True]
