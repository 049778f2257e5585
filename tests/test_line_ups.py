"""Searches carry few columns per hit and load footprints late through a runtime filter."""

import random
import re

import pytest

from scenecat.operators import cdse_search, dedup, line_ups, runtime_filter, skew
from scenecat.operators.catalog import with_scene
from scenecat.operators.runtime_filter import build_bloom_filter, build_key_filter
from scenecat.plans.sql import statement
from scenecat.session import materialize
from scenecat.workflows.searching import build_search_criteria
from tests.builders import product, rectangle, sorted_rows, s2_name, search, values_of
from tests.comparing import assert_matches_sql


@pytest.mark.parametrize(("words", "most_others"), [(1 << 22, 400), (16, 45_000)])
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, monkeypatch, words, most_others
):
    monkeypatch.setattr(runtime_filter, "MAX_FILTER_WORDS", words)
    df = spark.range(50_000).selectExpr("nullif(id, 0) AS id", "string(id % 7) AS name")
    filtered_df = df.where(build_bloom_filter(df.where("coalesce(id, 0) % 10 = 0")))
    key_count, total_count = filtered_df.selectExpr(
        "count_if(coalesce(id, 0) % 10 = 0)", "count(*)"
    ).first()
    assert key_count == 5_000 and total_count - key_count <= most_others


@pytest.mark.parametrize("count", [0, 3, 200])
def test_key_filter_handles_empty_small_and_large_key_sets(spark, count):
    matched_ids = values_of(
        spark.range(1_000).where(build_key_filter(spark.range(count))), "id"
    )
    assert matched_ids[:count] == [*range(count)] and len(matched_ids) <= 1.1 * count


def test_footprints_are_not_materialized_and_candidate_sets_are_evaluated_once(
    make_tables, monkeypatch, plan_of
):
    def make_version(source_pos, baseline, tile, west, east, cloud_cover=10):
        name = s2_name(baseline, tile)
        footprint = rectangle(west, 0, east, 1)
        return product(
            source_pos, name=name, footprint=footprint, cloud_cover=cloud_cover
        )

    needs_footprints = [
        make_version(1, "N1", "A", 0, 9, 50),
        make_version(2, "N1", "A", 0, 5),
    ]
    needs_footprints += [
        make_version(3, "N1", "A", 1, 2),
        make_version(4, "N1", "A", 7, 8),
    ]
    resolved_by_name = [
        make_version(5, "N1", "B", 0, 9),
        make_version(6, "N2", "B", 0, 1),
        product(7),
    ]
    searches = [
        search(search_id, max_cc=30 + 40 * (search_id % 2)) for search_id in range(40)
    ]
    tables = make_tables(
        cdse_products=needs_footprints + resolved_by_name, searches=searches
    )

    materialized_dfs = []
    candidate_dfs = []
    find_duplicates = line_ups._losers
    for module in (cdse_search, line_ups):
        monkeypatch.setattr(
            module,
            "materialize",
            lambda df: materialized_dfs.append(df) or materialize(df),
        )
    monkeypatch.setattr(
        line_ups,
        "_losers",
        lambda df, limit: candidate_dfs.append(df) or find_duplicates(df, limit),
    )
    flagged_df = cdse_search.evaluate_hits(
        build_search_criteria(tables), tables["cdse_products"]
    )
    dropped_df = flagged_df.where("NOT kept AND search_id < 2")
    assert sorted_rows(
        dropped_df, "search_id", "source_pos", "superseded_by", "covered_by"
    ) == [
        (0, 3, None, 2),
        (0, 5, 6, None),
        *((1, source_pos, None, 1) for source_pos in (2, 3, 4)),
        (1, 5, 6, None),
    ]
    assert materialized_dfs and not any(
        "footprint" in df.columns for df in materialized_dfs
    )
    assert values_of(candidate_dfs[0], "source_pos") == [1, 2, 2, 3, 3, 4, 4]
    plan_lines = plan_of(candidate_dfs[0]).splitlines()
    assert any(
        "Filter" in line and "Subquery" in line and "xxhash64" in line
        for line in plan_lines
    )


def test_large_candidate_sets_without_broadcast_match_reference_sql(
    make_tables, monkeypatch
):
    monkeypatch.setattr(dedup, "MAX_WINDOW_ROWS", 6)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(40)

    def make_version(source_pos):
        west = rng.randrange(6)
        name = s2_name(rng.choice(["N1"] * 9 + ["N2"]), rng.choice("AAABC"))
        footprint = (
            rectangle(west, 0, west + rng.randrange(3), 1) if source_pos % 20 else None
        )
        return product(
            source_pos, name=name, footprint=footprint, cloud_cover=rng.randrange(100)
        )

    searches = [
        search(
            i,
            max_cc=rng.choice((20, 50, 100)),
            filter_baseline=i % 3 == 0,
            filter_date=i > 1,
        )
        for i in range(12)
    ]
    tables = make_tables(
        cdse_products=[*map(make_version, range(60))], searches=searches
    )
    products = tables["cdse_products"]
    results = cdse_search.cdse_results(
        build_search_criteria(tables), products, fetch=["footprint"]
    )
    assert_matches_sql(
        results.drop("footprint"), tables.data_dir, statement("cdse_search")
    )
    result_rows, catalog_rows = (
        set(sorted_rows(df, "source_pos", "footprint")) for df in (results, products)
    )
    assert result_rows <= catalog_rows


def test_passthrough_columns_are_shuffled_once(spark, monkeypatch, configure, capsys):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    versions = spark.range(2).selectExpr("id AS source_pos", f"'{s2_name()}' AS name")
    products = versions.selectExpr("*", f"'{rectangle(0, 0, 1, 1)}' AS footprint")
    hits = with_scene(versions).selectExpr(
        "*",
        "1L AS search_id",
        "true AS filter_baseline",
        "true AS filter_date",
        "'/a' AS outdir",
    )
    flagged_df = line_ups.flag_duplicates_by_candidate_set(materialize(hits), products)
    flagged_df.explain("formatted")
    assert len(re.findall(r"\) Exchange\nInput .*outdir", capsys.readouterr().out)) == 1
    assert values_of(flagged_df, "kept") == [False, True]
