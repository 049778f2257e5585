"""Tests that skew-handling operators return correct results and query plans prune their scans."""

import random
import re
from collections import Counter
from datetime import date, timedelta
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, lit, spark_partition_id

from scenecat.functions.geometry import BBOX_COLUMNS, WINDOW_COLUMNS
from scenecat.operators import ranking, skew
from scenecat.operators.box_join import box_join
from scenecat.operators.cdse_search import cdse_hits
from scenecat.operators.components import box_components, connected_components
from scenecat.operators.landsat_search import landsat_hits
from scenecat.operators.tile_cover import greedy_set_cover
from scenecat.plans.catalogs import cdse_searchable_catalog
from scenecat.sources.tables import Tables
from scenecat.workflows.searching import build_search_criteria, with_single_search
from tests.builders import sorted_rows

AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def random_box(rng, max_offset=12):
    """Return a random box with integer coordinates, so boxes touch each other and cell edges."""
    x = rng.randint(-max_offset, max_offset)
    y = rng.randint(-max_offset, max_offset)
    width, height = (rng.choice((0, 1, 1, 2, 3, 3, 20, 400)) for _ in "xy")
    return float(x), float(y), float(x + width), float(y + height)


def touch(a, b):
    return a[0] <= b[2] and b[0] <= a[2] and a[1] <= b[3] and b[1] <= a[3]


def partition(labelled_members):
    groups = {}
    for member, label in labelled_members:
        groups.setdefault(label, set()).add(member)
    return sorted(map(sorted, groups.values()))


@pytest.mark.parametrize("broadcast_bytes", [skew.MAX_BROADCAST_BYTES, 0])
def test_box_join_returns_each_intersecting_pair_once(
    spark, monkeypatch, plan_of, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(skew, "PARTNERS_PER_LANE", 4)
    rng = random.Random(4)

    def random_date():
        return date(rng.choice((1960, 2024, 2024, 2024, 2090)), 1, 1) + timedelta(
            rng.randrange(90)
        )

    items = [(i, *random_box(rng), random_date()) for i in range(200)]
    windows = [
        (i, *random_box(rng), *sorted((random_date(), random_date())))
        for i in range(40)
    ]
    windows += [
        (i, 0.0, 0.0, 1.0, 1.0, date(2024, 1, 1), date(2024, 3, 1))
        for i in range(40, 60)
    ]
    null_bbox_items = [(-1, None, 0.0, 1.0, 1.0, date(2024, 2, 1))]
    pairs_df = box_join(
        spark.createDataFrame(items + null_bbox_items, ["item", *BBOX_COLUMNS, "day"]),
        spark.createDataFrame(
            windows, ["window", *WINDOW_COLUMNS, "date_start", "date_end"]
        ),
        day="day",
    )
    assert sorted_rows(pairs_df, "item", "window") == [
        (i[0], w[0])
        for i in items
        for w in windows
        if touch(i[1:5], w[1:5]) and w[5] <= i[5] <= w[6]
    ]
    plan = plan_of(pairs_df)
    assert not re.search("CartesianProduct|NestedLoop", plan)
    assert bool(re.search(r"SortMergeJoin.*_lane", plan)) == (broadcast_bytes == 0)


def make_windows_and_items(spark):
    """Return ten-year windows at 20 locations and items at 40 locations.

    Each item location has one item within the ten-year range and one after it.
    """
    windows_df = spark.range(20).selectExpr(
        *(
            "id AS window",
            "4D * id + 1 AS west",
            "3D AS south",
            "west + 1 AS east",
            "4D AS north",
        ),
        *("DATE '2010-01-01' AS date_start", "DATE '2019-12-31' AS date_end"),
    )
    items_df = spark.range(80).selectExpr(
        *(
            "id AS item",
            "4D * (id % 40) + 1 AS xmin",
            "3D AS ymin",
            "xmin AS xmax",
            "4D AS ymax",
        ),
        "if(id < 40, DATE '2019-12-31', DATE '2020-06-01') AS day",
    )
    return windows_df, items_df


def test_long_date_ranges_do_not_force_item_shuffle(spark, monkeypatch, plan_of):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 50_000)
    monkeypatch.setattr(skew, "PARTNERS_PER_LANE", 1)
    windows_df, items_df = make_windows_and_items(spark)
    duplicate_df = windows_df.where("window = 19").withColumn("window", lit(99))
    pairs_df = box_join(items_df, windows_df.union(duplicate_df), day="day")
    assert sorted_rows(pairs_df, "item", "window") == [
        *((i, i) for i in range(20)),
        (19, 99),
    ]
    assert "SortMergeJoin" not in plan_of(pairs_df)


def test_items_are_prefiltered_by_window_and_shuffled_once(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    inputs, join = [], skew.many_to_many_join
    monkeypatch.setattr(
        skew, "many_to_many_join", lambda df, *a: inputs.append(df) or join(df, *a)
    )
    windows_df, items_df = make_windows_and_items(spark)
    region_df = spark.sql(
        "SELECT 99L, 0D, 3D, 18D, 4D, DATE '2019-12-31', DATE '2019-12-31'"
    )
    pairs_df = box_join(items_df, windows_df.union(region_df), day="day")
    expected = [(i, i) for i in range(20)] + [(i, 99) for i in range(5)]
    assert sorted_rows(pairs_df, "item", "window") == sorted(expected)
    # Allow for false positives from the prefilter.
    assert 20 <= inputs[0].count() <= 22


def test_group_stats_allow_aqe_to_split_skewed_key(spark, configure, plan_of):
    configure(AGGRESSIVE_SKEW_JOIN_CONF)
    df = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id) AS k", "uuid() AS v"
    )
    stats_df = skew.with_group_stats(df, ["k"], size=count("*"))
    assert "skew=true" in plan_of(stats_df)
    assert sorted_rows(stats_df.groupBy("size").count()) == [
        (1, 15_000),
        (15_000, 15_000),
    ]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(["hot", "hot", "hot", "a", "b", None]), max_size=200))
def test_row_numbers_match_running_count(spark, keys):
    df = spark.createDataFrame(list(enumerate(keys)), "id int, key string")
    running_counts = Counter()
    group_sizes = Counter(keys)
    expected = []
    for row_id, key in enumerate(keys):
        expected.append((row_id, key, running_counts[key], group_sizes[key]))
        running_counts[key] += 1
    assert sorted_rows(ranking.number_rows(df, ["key"], ["id"])) == expected


def test_global_row_numbering_uses_multiple_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = ranking.number_rows(spark.range(5_000), [], ["id"])
    assert numbered_df.where("position != id OR group_rows != 5000").isEmpty()
    assert numbered_df.groupBy(spark_partition_id()).agg(F.max("position")).count() > 2


def test_percentiles_use_nearest_rank(spark):
    values = (
        [("a", v) for v in range(1, 21)]
        + [("b", 7), ("b", None)]
        + [("c", 1)] * 50
        + [("c", 2)] * 3
    )
    df = spark.createDataFrame(values, "key string, value int")
    result_df = ranking.exact_percentiles(
        df, ["key"], "value", {"p50": 50, "p95": 95, "top": 100}
    )
    assert sorted_rows(result_df) == [
        ("a", 20, 10, 19, 20),
        ("b", 1, 7, 7, 7),
        ("c", 53, 1, 2, 2),
    ]


def test_top_n_applies_partial_limit_before_shuffle(spark, plan_of):
    df = spark.range(100).selectExpr("id", "id % 2 AS key")
    assert re.search(
        "WindowGroupLimit.*Partial",
        plan_of(ranking.top_n_per_group(df, ["key"], ["id"], 3, "n")),
    )


def test_mark_first_flags_one_row_of_skewed_group_across_buckets(spark, monkeypatch):
    monkeypatch.setattr(ranking, "_HEATS", 7)
    df = spark.range(500).selectExpr("id", "if(id < 498, NULL, id) AS key")
    marked_df = ranking.mark_first(df, ["key"], ["id"])
    assert sorted_rows(marked_df, "id", "is_first") == [
        (i, i in (0, 498, 499)) for i in range(500)
    ]


def test_long_chains_form_single_connected_components(spark):
    edges_df = (
        spark.range(400).where("id != 200").selectExpr("id AS node", "id + 1 AS other")
    )
    assert partition(sorted_rows(connected_components(edges_df))) == [
        [*range(201)],
        [*range(201, 401)],
    ]


def test_box_components_match_brute_force(spark):
    rng = random.Random(5)
    boxes = [box for box in (random_box(rng, 15) for _ in range(200)) if max(box) < 19]
    boxes += [
        (-rng.random(), -rng.random(), rng.random(), rng.random()) for _ in range(150)
    ]
    boxes += [
        (x, y, x, y)
        for x, y in ((rng.uniform(0.8, 1), rng.uniform(0.8, 1)) for _ in range(40))
    ]
    labels = list(range(len(boxes)))
    for i, box in enumerate(boxes):
        neighbor_labels = {
            labels[j] for j, other in enumerate(boxes) if touch(box, other)
        }
        labels = [labels[i] if label in neighbor_labels else label for label in labels]
    df = spark.createDataFrame(
        [(i, *box) for i, box in enumerate(boxes)], ["id", *BBOX_COLUMNS]
    )
    assert partition(sorted_rows(box_components(df), "id", "component")) == partition(
        enumerate(labels)
    )


def test_parallel_set_cover_matches_sequential_greedy(spark):
    rng = random.Random(6)
    regions = {
        (
            f"area{rng.randrange(8)}",
            tuple(sorted(rng.sample("ABCDEFGHIJ", rng.randint(1, 3)))),
        ): rng.randint(1, 3)
        for _ in range(120)
    }
    regions_df = spark.createDataFrame(
        [(a, list(t), n) for (a, t), n in regions.items()],
        ["aoi_id", "tiles", "points"],
    )
    expected = []
    while regions:
        gains = Counter()
        for (aoi_id, tiles), points in regions.items():
            gains.update({(aoi_id, tile): points for tile in tiles})
        aoi_id, tile = min(gains, key=lambda candidate: (-gains[candidate], candidate))
        expected.append((aoi_id, tile, gains[aoi_id, tile]))
        regions = {
            (a, t): n for (a, t), n in regions.items() if a != aoi_id or tile not in t
        }
    assert sorted_rows(greedy_set_cover(regions_df)) == sorted(expected)


def test_search_predicates_are_pushed_down_to_catalog_scans(spark, sample_dir, plan_of):
    tables = Tables(spark, sample_dir)
    searches = {
        "cdse": (
            cdse_hits,
            "cdse_products",
            ["product_type", "cloud_cover", "sensing_time"],
        ),
        "m2m": (
            landsat_hits,
            "landsat_scenes",
            ["dataset", "cloud_cover", "acquired", "xmin"],
        ),
    }
    for service, (search_fn, table, columns) in searches.items():
        criteria = build_search_criteria(
            with_single_search(tables, service, "2024-1-5", "2024-1-25")
        )
        plan = plan_of(search_fn(criteria, tables[table]).select("source_pos"))
        filters, read_schema = re.search(
            r"PushedFilters: (.*), ReadSchema: (.*)", plan
        ).groups()
        assert all(f"({column}," in filters for column in columns)
        assert not re.search("modified_at|entity_id", read_schema)
        assert not re.search(
            r"Python|Cartesian|NestedLoop|Exchange hashpartitioning", plan
        )


def test_stored_catalog_search_matches_source_and_pushes_down_bbox_filters(
    spark, sample_dir, workspace, plan_of
):
    cdse_searchable_catalog(spark, sample_dir, workspace.location)
    criteria = build_search_criteria(Tables(spark, sample_dir))
    source_hits_df, stored_hits_df = (
        cdse_hits(criteria, tables["cdse_products"]).select("search_id", "source_pos")
        for tables in (
            Tables(spark, sample_dir),
            Tables(spark, [workspace.location, sample_dir]),
        )
    )
    assert sorted_rows(source_hits_df) == sorted_rows(stored_hits_df)
    filters = re.search(r"PushedFilters: (.*), ReadSchema", plan_of(stored_hits_df))[1]
    assert all(f"({column}," in filters for column in BBOX_COLUMNS)


def test_key_lookup_filters_stored_table_before_shuffle(spark, workspace, plan_of):
    table = workspace.table("numbers", ["id"])
    table.replace(spark.range(1_000).selectExpr("id", "'old' AS value"))
    table.upsert(spark.range(500, 600).selectExpr("id", "'new' AS value"), note=7)
    result_df = table.read(broadcast(spark.range(499, 501)))
    assert (sorted_rows(result_df), table.note()) == ([(499, "old"), (500, "new")], 7)
    nodes = re.findall(
        r"Exchange hash|BroadcastHashJoin.*LeftSemi|FileScan", plan_of(result_df)
    )
    assert all(
        "LeftSemi" in parent for parent, node in pairwise(nodes) if node == "FileScan"
    )
