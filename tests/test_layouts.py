"""Storage layout of catalogs and inventories: pruning on read and partition rewrites on merge."""

import random
import re
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from scenecat.functions.geometry import BBOX_COLUMNS
from scenecat.functions.hilbert import hilbert_key
from scenecat.operators import layouts, orders
from scenecat.operators.cdse_search import cdse_hits
from scenecat.operators.landsat_search import landsat_hits
from scenecat.plans import archives, catalogs, ingest
from scenecat.sinks.catalogs import PRODUCTS_SPEC, StoredCatalog
from scenecat.sources.tables import Tables
from scenecat.workflows.downloading import check_landsat_results, plan_s2_fetch
from scenecat.workflows.searching import build_search_criteria
from tests import builders
from tests.builders import (
    day,
    feature,
    held,
    rectangle,
    sorted_rows,
    scene,
    search,
    sensed,
    values_of,
)

CATALOGS = {
    "cdse": ("cdse_products", catalogs.cdse_searchable_catalog, cdse_hits),
    "m2m": ("landsat_scenes", catalogs.landsat_searchable_catalog, landsat_hits),
}


def test_hilbert_curve_visits_every_cell_in_unit_steps(spark):
    cells = spark.range(256).selectExpr("id % 16 AS x", "id DIV 16 AS y")
    key = hilbert_key("(x + 0.5) * 22.5 - 180", "(y + 0.5) * 11.25 - 90", levels=4)
    path = sorted_rows(cells.select(key.alias("key"), "x", "y"))
    assert [cell[0] for cell in path] == [*range(256)]
    assert all(abs(a[1] - b[1]) + abs(a[2] - b[2]) == 1 for a, b in pairwise(path))


def read_row_group_bboxes(directory):
    for path in Path(directory.removeprefix("file:")).rglob("*.parquet"):
        footer = pq.read_metadata(path)
        for row_group in map(footer.row_group, range(footer.num_row_groups)):
            west, south, east, north = (
                row_group.column(footer.schema.names.index(column)).statistics
                for column in BBOX_COLUMNS
            )
            yield west.min, south.min, east.max, north.max


@pytest.mark.parametrize("service", CATALOGS)
def test_search_prunes_partitions_and_row_groups(
    spark, make_tables, workspace, plan_of, service
):
    rng = random.Random(41)
    corners = [(rng.uniform(-60, 60), rng.uniform(-50, 50)) for _ in range(6_000)]
    bboxes = [(x, y, x + 1, y + 1) for x, y in corners] + [(-180, 10, 180, 11)] * 4
    table_name, write_catalog, find_hits = CATALOGS[service]
    input_tables = make_tables(
        cdse_products=[
            sensed(i, 31 * (i % 2), footprint=rectangle(*bbox))
            for i, bbox in enumerate(bboxes)
        ]
        + [
            sensed(-1, 0, collection="LANDSAT-5"),
            sensed(-2, 0, product_type=None, footprint=None),
        ],
        landsat_scenes=[
            scene(i, acquired=day(31 * (i % 2)), **dict(zip(BBOX_COLUMNS, bbox)))
            for i, bbox in enumerate(bboxes)
        ]
        + [
            scene(-1, "LT05_x"),
            scene(-2, acquired=day(-30_000), dataset="", xmin=None),
        ],
        aoi_features=[feature(1, "here", rectangle(8, 8, 12, 12))],
        searches=[
            search(
                1, service, aoi_id="here", date_start=day(-20_000), date_end=day(20_000)
            ),
            search(2, service, data_collection="LANDSAT-5", sat_list=["LT05"]),
        ],
    )
    stored_df = write_catalog(
        spark, input_tables.data_dir, workspace.location, rows_per_group=100
    )
    assert sorted_rows(stored_df, *input_tables[table_name].columns) == sorted_rows(
        input_tables[table_name]
    )

    row_groups = [
        bbox
        for bbox in read_row_group_bboxes(workspace.path(table_name))
        if None not in bbox
    ]
    scanned_groups = [
        bbox for bbox in row_groups if max(bbox[:2]) <= 12 and min(bbox[2:]) >= 8
    ]
    assert len(row_groups) >= 60 and len(scanned_groups) <= 0.2 * len(row_groups)

    criteria = build_search_criteria(input_tables)
    unpruned_df, pruned_df = (
        find_hits(criteria, tables[table_name]).select("search_id", "source_pos")
        for tables in (input_tables, Tables(spark, workspace.location))
    )
    hits = sorted_rows(pruned_df)
    assert hits == sorted_rows(unpruned_df) and (2, -1) in hits
    plan = plan_of(
        find_hits(
            criteria.where("search_id = 1"),
            Tables(spark, workspace.location)[table_name],
        )
    )
    partition_filters, pushed_filters = re.search(
        "PartitionFilters: (.*), PushedFilters: (.*)", plan
    ).groups()
    assert "Contains(shelf" in partition_filters and "shelf_month" in partition_filters
    assert (
        "LessThanOrEqual(xmin,12.0)" in pushed_filters
        and "GreaterThanOrEqual(ymax,8.0)" in pushed_filters
    )


def test_merge_rewrites_only_affected_month_partitions(spark, make_tables, workspace):
    def make_item(product_id, start):
        return builders.product_item(
            product_id, ContentDate={"Start": f"{start}T00:00:00Z"}
        )

    items = [make_item("p1", "2024-03-02"), make_item("new", "2024-06-01")]
    tables = make_tables(
        cdse_products=[sensed(month, 31 * month) for month in range(4)],
        search_responses=[builders.response(1, {"value": items})],
    )
    catalog = StoredCatalog(workspace, PRODUCTS_SPEC)
    catalog.load(tables["cdse_products"])
    before_df = catalog.table.read()
    ingest.cdse_catalog_merge(spark, tables.data_dir, workspace.location)
    after_df = workspace.table("cdse_products").read()

    def parse_months(paths):
        return sorted(
            int(month) for month in re.findall(r"month=2024-(\d+)", " ".join(paths))
        )

    old_files = set(before_df.inputFiles())
    new_files = set(after_df.inputFiles())
    assert (
        parse_months(old_files & new_files),
        parse_months(new_files - old_files),
    ) == ([1, 4], [3, 6])
    assert parse_months(catalog.table.obsolete_folders()) == [2, 3]
    assert sorted_rows(
        after_df.selectExpr("product_id", "month(shelf_month) AS month", "change")
    ) == [
        ("new", 6, "inserted"),
        ("p0", 1, "kept"),
        ("p1", 3, "updated"),
        ("p2", 3, "kept"),
        ("p3", 4, "kept"),
    ]
    assert before_df.count() == 4


def test_single_search_prunes_inventory_to_its_archive(
    spark, make_tables, workspace, plan_of
):
    paths = builders.s2_path(1), builders.landsat_path(builders.landsat_id())
    input_tables = make_tables(
        archive_inventory=[
            held(path, outdir=f"/{n}") for n in range(12) for path in paths
        ],
        cdse_products=[builders.product(1), builders.product(2)],
        landsat_scenes=[scene(1, builders.landsat_id()), scene(2)],
        searches=[search(1, outdir="/3"), search(2, "m2m", outdir="/3")],
    )
    archives.archive_bucketed_inventory(
        spark, input_tables.data_dir, workspace.location
    )
    tables = Tables(spark, [workspace.location, input_tables.data_dir])
    criteria = build_search_criteria(input_tables)
    for source in (input_tables, tables):
        pruned_df = layouts.prune_inventory(source["archive_inventory"], criteria)
        assert values_of(pruned_df, "outdir") == ["/3"] * 2

    s2_df = plan_s2_fetch(tables, criteria).selectExpr(
        "source_pos", "action = 'held' AS held"
    )
    for checked_df in (
        s2_df,
        check_landsat_results(tables, criteria).select("source_pos", "held"),
    ):
        assert re.search(
            r"archive_bucket#\d+ = \d+.*EqualTo\(outdir,/3\)", plan_of(checked_df)
        )
        assert sorted_rows(checked_df) == [(1, True), (2, False)]


def test_entity_filter_keeps_or_drops_all_tickets_of_a_download(spark, make_tables):
    ticket = builders.ticket
    tables = make_tables(
        order_records=[*map(builders.record, (1, 2, 3))],
        download_tickets=[
            ticket(1),
            ticket(2, url="a"),
            ticket(2, entity_id="e1"),
            ticket(3),
        ],
    )
    history = tables["download_tickets"], tables["order_records"]
    matched_df = orders.match_tickets_for_entities(
        spark.sql("SELECT 'e1' AS entity_id"), *history
    )
    assert sorted_rows(matched_df, "download_id", "entity_id") == [(1, "e1"), (2, "e2")]
