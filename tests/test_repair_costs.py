"""Tests that a repair joins only potentially corrupt files and their catalog rows and tickets."""

import re

from scenecat.operators import archive_audit, orders
from scenecat.plans import downloads
from tests.builders import (
    held,
    landsat_id,
    landsat_path,
    product,
    record,
    sorted_rows,
    s2_path,
    scene,
    ticket,
    values_of,
)


def test_intact_files_and_their_catalog_rows_are_filtered_before_joins(
    spark, make_tables, monkeypatch, plan_of
):
    empty_id = landsat_id()
    intact_id = landsat_id(tier="T2")
    file_sizes = {
        s2_path(1): 7,
        s2_path(2): 100,
        landsat_path(empty_id): 0,
        landsat_path(intact_id): 5,
    }
    tables = make_tables(
        cdse_products=[*map(product, (1, 2, 3))],
        landsat_scenes=[scene(1, empty_id), scene(2, intact_id)],
        order_records=[record(1), record(2)],
        download_tickets=[ticket(1), ticket(2)],
        archive_inventory=[held(*entry) for entry in file_sizes.items()],
    )
    join_inputs = []
    original_repair_manifest = archive_audit.repair_manifest
    monkeypatch.setattr(
        archive_audit,
        "repair_manifest",
        lambda *dfs: join_inputs.extend(dfs) or original_repair_manifest(*dfs),
    )
    repair_df = downloads.archive_repair(spark, tables.data_dir)
    assert sorted_rows(repair_df, "old_bytes", "source_ref") == [
        (0, ticket(1)["url"]),
        (7, "p1"),
    ]
    columns = "size_bytes", "product_id", "entity_id", "download_id"
    assert [*map(values_of, join_inputs, columns)] == [[0, 7], ["p1"], ["e1"], [1]]
    assert re.search(
        r"DataFilters: .*xxhash64\(download_id.*download_tickets",
        plan_of(join_inputs[-1]),
    )


def test_prefiltered_inputs_produce_same_manifest_as_full_tables(make_tables):
    sizes = [100, 70, 85, 0, -1, None]
    paths = [*map(s2_path, (1, 2, 3, 9)), landsat_path(landsat_id()), None, ""]
    paths += ["Sentinel2/elsewhere/" + s2_path(1).rpartition("/")[2]]
    inventory_rows = [held(path, size, f"/{size}") for path in paths for size in sizes]
    tables = make_tables(
        cdse_products=[
            *[product(1)] * 2,
            product(2, content_length=None),
            product(3, content_length=0, product_id=None),
            product(4, name=product(1)["name"], content_length=70),
            product(5, name=None),
            product(6, name="short"),
        ],
        landsat_scenes=[
            scene(1, landsat_id()),
            scene(2, landsat_id()),
            scene(3, "short"),
        ],
        order_records=[*map(record, (1, 2, 3))],
        download_tickets=[
            ticket(2),
            ticket(3, url="a"),
            ticket(3, url="z", entity_id="e2"),
        ],
        archive_inventory=inventory_rows * 2,
    )
    inventory_df, *catalog_dfs = (
        tables[name]
        for name in ("archive_inventory", "cdse_products", "landsat_scenes")
    )
    tickets_df = orders.match_tickets(
        tables["download_tickets"], tables["order_records"]
    )
    for input_df, expected_count in ((inventory_df, 14), (inventory_df.limit(0), 0)):
        *filtered_dfs, scenes_df = archive_audit.prefilter_repair_inputs(
            input_df, *catalog_dfs
        )
        filtered_tickets_df = tickets_df.where(
            orders.build_download_filter(scenes_df, tables["download_tickets"])
        )
        manifest_rows = sorted_rows(
            archive_audit.repair_manifest(*filtered_dfs, scenes_df, filtered_tickets_df)
        )
        assert manifest_rows == sorted_rows(
            archive_audit.repair_manifest(input_df, *catalog_dfs, tickets_df)
        )
        assert len(manifest_rows) == expected_count


def test_repair_skips_misplaced_file_lookup(make_tables, plan_of):
    misplaced_path = "Sentinel2/elsewhere/" + s2_path(1).rpartition("/")[2]
    tables = make_tables(
        cdse_products=[product(1), product(1), product(2, name=None)],
        archive_inventory=[
            held(s2_path(1), 7),
            held(misplaced_path, 0),
            held(None, 0),
            held("", 1),
        ],
    )
    input_dfs = [
        tables[name]
        for name in ("archive_inventory", "cdse_products", "landsat_scenes")
    ]
    tickets_df = orders.match_tickets(
        tables["download_tickets"], tables["order_records"]
    )
    manifest_df = archive_audit.repair_manifest(*input_dfs, tickets_df)
    assert sorted_rows(manifest_df, "rel_path", "source_ref") == [(s2_path(1), "p1")]
    assert "file_name" not in plan_of(manifest_df)
    reconciled_df = archive_audit.reconcile(*input_dfs)
    assert values_of(reconciled_df, "verdict") == [
        "misplaced",
        "unknown",
        "unknown",
        "wrong_size",
    ]
