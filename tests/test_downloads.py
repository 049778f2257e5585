"""Tests for fetch plans, orders and end-to-end downloads on small fixture tables."""

from datetime import timedelta

import pytest

from scenecat.client import Client
from scenecat.plans import downloads, orders
from scenecat.sinks.http import HttpHost
from scenecat.workflows.downloading import Downloader
from tests.builders import (
    NOON,
    add_file,
    held,
    landsat_id,
    landsat_path,
    option,
    product,
    record,
    replies,
    sorted_rows,
    s2_path,
    scene,
    search,
    ticket,
    values_of,
)


def test_empty_sentinel_file_is_refetched(spark, make_tables, workspace):
    landsat_product = product(
        5, name="short", collection="LANDSAT-5", product_type=None
    )
    tables = make_tables(
        cdse_products=[*map(product, (1, 2, 3, 4)), landsat_product],
        searches=[
            search(1, outdir="/a"),
            search(2, outdir="/new", data_collection="LANDSAT-5"),
            search(3),
        ],
        archive_inventory=[
            held(s2_path(1)),
            held(s2_path(2), 0),
            held(s2_path(3), outdir="/A"),
        ],
    )
    plan = downloads.s2_fetch_plan(spark, tables.data_dir, workspace.location)
    actions = [action for _, action in sorted_rows(plan, "source_pos", "action")]
    assert actions == ["held", "fetch", "fetch", "fetch", "malformed"]
    assert values_of(workspace.table("manifest").read(), "source_pos") == [2, 3, 4]
    assert values_of(workspace.table("malformed_names").read(), "name") == ["short"]


@pytest.fixture
def landsat_dir(make_tables):
    ids = ["short", landsat_id(tier="RT"), landsat_id(tier="T2"), landsat_id("LT04")]
    ids += [landsat_id(processed=str(i)) for i in range(4, 8)]
    scenes = [scene(i, display_id) for i, display_id in enumerate(ids)]
    scenes[6]["entity_id"] = "e5"
    latest = dict(
        order_id=2, url="https://host.invalid/fresh", seen_at=NOON + timedelta(days=1)
    )
    return make_tables(
        landsat_scenes=scenes,
        searches=[search(1, "m2m", outdir="/a", tier_list=["T1", None])],
        archive_inventory=[held(landsat_path(ids[1]), 0)],
        download_options=[
            *map(option, ("e3", "e5", "e5", "e7")),
            option("e4", available=None),
        ],
        download_tickets=[ticket(5, None), ticket(5, None, **latest)],
        transfer_replies=replies(latest["url"], 200),
    ).data_dir


def test_landsat_plan_assigns_first_matching_action(spark, landsat_dir):
    plan = downloads.landsat_fetch_plan(spark, landsat_dir)
    assert [action for _, action in sorted_rows(plan, "source_pos", "action")] == [
        "malformed",
        "held",
        "filtered",
        "unknown_sensor",
        "unavailable",
        "fetch",
        "same_entity",
        "fetch",
    ]


def test_landsat_download_uses_latest_ticket(spark, landsat_dir, workspace, tmp_path):
    outcomes = downloads.landsat_download(
        spark, landsat_dir, workspace.location, tmp_path / "root"
    )
    assert sorted_rows(outcomes, "entity_id", "status") == [
        ("e5", "saved"),
        ("e7", "no_ticket"),
    ]
    assert (
        tmp_path / "root/a" / landsat_path(landsat_id(processed="5"))
    ).read_bytes() == b"data"
    assert sorted_rows(workspace.table("counts").read()) == [(1, 8, 1, 5)]
    assert values_of(workspace.table("orders").read(), "entity_id") == ["e5", "e7"]


def test_pathrow_filter_requires_exact_match_unless_empty(spark, make_tables):
    filters = [["001034"], ["1034", None], []]
    data_dir = make_tables(
        landsat_scenes=[scene(1, landsat_id()), scene(2, landsat_id(pathrow="001035"))],
        searches=[
            search(i, "m2m", outdir="/a", pathrow_list=pathrows)
            for i, pathrows in enumerate(filters)
        ],
        download_options=[option("e1"), option("e2")],
    ).data_dir
    plan = sorted_rows(downloads.landsat_fetch_plan(spark, data_dir))
    assert [action for *_, action in plan] == [
        "fetch",
        *["filtered"] * 3,
        "fetch",
        "fetch",
    ]


def test_order_batches_deduplicate_available_products(spark, landsat_dir):
    add_file(landsat_dir, "download_options", [option("e5", product_id="Alt")])
    assert sorted_rows(downloads.landsat_order_batches(spark, landsat_dir)) == [
        (
            1,
            "LC08",
            "download-LC08",
            "landsat_ot_c2_l1",
            4,
            3,
            "e5:Alt,e5:bundle,e7:bundle",
        )
    ]


@pytest.fixture
def shared_archive_dir(make_tables):
    """Build tables where two searches match the same three files, the first listed under two IDs."""
    search_options = dict(outdir="/a", filter_date=False)
    return make_tables(
        cdse_products=[
            product(1),
            product(2, content_length=0),
            product(3, content_length=None),
            product(4, name=product(1)["name"], content_length=250),
        ],
        landsat_scenes=[scene(1)],
        download_options=[
            option("e1", filesize=7),
            option("e1", filesize=900, available=False),
        ],
        searches=[
            search(1, **search_options),
            search(2, **search_options),
            search(3, "m2m", outdir="/a"),
        ],
        archive_inventory=[
            *(
                held(s2_path(1), size, outdir)
                for outdir, size in zip(["/b", "/c", "/d"], [5, 9, 9])
            ),
            held(s2_path(2), 0, "/b"),
        ],
        transfer_replies=replies("p1", 500, 200)
        + replies("p2", 404, 200)
        + replies("p4", 200),
    ).data_dir


def test_shared_file_is_downloaded_once_from_first_listing(spark, shared_archive_dir):
    outcomes = downloads.s2_download(spark, shared_archive_dir)
    assert sorted_rows(outcomes, "product_id", "status", "tries", "size_bytes") == [
        ("p1", "saved", 2, 4),
        ("p2", "failed", 1, None),
        ("p3", "failed", 0, None),
    ]


def test_local_copy_plan_uses_largest_existing_copy_as_source(
    spark, shared_archive_dir
):
    assert sorted_rows(
        downloads.archive_local_copy_plan(spark, shared_archive_dir)
    ) == [("/a", s2_path(1), "/c", 9, 2)]


def test_volume_estimate_counts_shared_file_once_at_max_size(spark, shared_archive_dir):
    assert sorted_rows(
        downloads.download_volume_estimate(spark, shared_archive_dir)
    ) == [("/a", "cdse", 8, 2, 3, 250, 2), ("/a", "m2m", 1, 1, 1, 7, 0)]


def test_tickets_are_deduplicated_and_matched_per_order(spark, make_tables):
    data_dir = make_tables(
        order_records=[
            record(1),
            record(1),
            record(2, "duplicate"),
            record(3, "failed"),
            record(4),
        ],
        download_tickets=[
            ticket(1),
            ticket(1, 2),
            ticket(2),
            ticket(3),
            ticket(4, order_id=2),
            ticket(9),
        ],
    ).data_dir
    assert sorted_rows(
        orders.landsat_ticket_match(spark, data_dir), "download_id", "listings"
    ) == [(1, 2), (2, 1)]
    assert sorted_rows(orders.landsat_order_progress(spark, data_dir)) == [
        (1, "download-LC08", 4, 2, 1, 1, False)
    ]


def test_sync_reuses_plan_on_resume_and_replans_after_completion(
    spark, make_tables, workspace
):
    tables = make_tables(
        cdse_products=[product(1), product(2), product(3)],
        searches=[search(1, outdir="/a"), search(2, outdir="/a")],
        archive_inventory=[held(s2_path(2), 0), held("notes.txt")],
        transfer_replies=replies("p1", 200),
    )
    interrupted = Downloader(tables, workspace)
    assert values_of(interrupted.transfer(interrupted.sync_manifest()), "status") == [
        "failed",
        "failed",
        "saved",
    ]

    add_file(tables.data_dir, "cdse_products", [product(4)])
    add_file(tables.data_dir, "searches", [search(3, outdir="/b", ron_list=["R001"])])
    add_file(
        tables.data_dir, "transfer_replies", replies("p2", 200) + replies("p4", 200)
    )
    resumed = downloads.archive_sync(spark, tables.data_dir, workspace.location)
    assert sorted_rows(resumed, "rel_path", "size_bytes", "change") == [
        (s2_path(1), 4, "added"),
        (s2_path(2), 4, "replaced"),
        ("notes.txt", 100, "unchanged"),
    ]
    assert values_of(
        workspace.table("transfers").read().where("resumed"), "source_ref"
    ) == ["p1"]

    replanned = downloads.archive_sync(spark, tables.data_dir, workspace.location)
    assert sorted_rows(replanned.exceptAll(resumed), "outdir", "rel_path") == [
        ("/a", s2_path(4)),
        ("/b", s2_path(1)),
    ]
    assert values_of(workspace.table("transfers").read(), "source_ref") == [
        "p1",
        "p3",
        "p4",
    ]


def test_client_downloads_only_results_matching_caller_filters(make_tables, tmp_path):
    tables = make_tables(
        cdse_products=[product(1), product(2, cloud_cover=40)],
        landsat_scenes=[scene(1, landsat_id()), scene(2, landsat_id(tier="T2"))],
        download_options=[option("e1"), option("e2")],
        download_tickets=[ticket(1, None), ticket(2, None)],
        transfer_replies=replies("p1", 200) + replies(ticket(1)["url"], 200),
    )
    assert isinstance(Client(tables).host, HttpHost)
    client = Client(tables, replay=True)
    date_range = ("2024-01-01", "2024-02-01")
    archive = tmp_path / "archive"
    products = client.find_sentinel(*date_range, tile_list="T32TPS").where(
        "cloud_cover < 20"
    )
    assert values_of(client.download_sentinel(products, archive), "status") == ["saved"]
    assert client.download_sentinel(products, archive).isEmpty()
    client.download_landsat(client.find_landsat(*date_range), archive, tier_list=["T1"])
    files = {
        str(path.relative_to(archive)) for path in archive.rglob("*") if path.is_file()
    }
    assert files == {s2_path(1), landsat_path(landsat_id())}
