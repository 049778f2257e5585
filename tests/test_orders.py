"""Tests for order response parsing and order fulfilment. Malformed responses are synthetic."""

import json
from datetime import timedelta

import pytest

from scenecat.plans import orders
from scenecat.sources.order_replies import OrderReplies
from scenecat.sources.tables import Tables
from scenecat.streaming import orders as order_state
from tests.builders import (
    NOON,
    landsat_id,
    landsat_path,
    record,
    replies,
    sorted_rows,
    scene,
    ticket,
)


def make_exchange(
    exchange_id, endpoint, data, order_id=1, call_no=1, error=None, **overrides
):
    body = {"errorCode": error, "errorMessage": error and "slow down", "data": data}
    return {
        "exchange_id": exchange_id,
        "order_id": order_id,
        "label": "download-LC08",
        "endpoint": f"download-{endpoint}",
        "call_no": call_no,
        "replied_at": NOON + timedelta(hours=exchange_id),
        "http_status": 200,
        "body": json.dumps(body),
    } | overrides


def make_ready_download(download_id, **overrides):
    return {
        "downloadId": download_id,
        "entityId": f"e{download_id}",
        "url": f"u{download_id}",
    } | overrides


def make_available_response(*tickets):
    return {"available": tickets}


def test_parses_responses_into_tables_and_quarantines_invalid_entries(
    spark, make_tables, workspace
):
    bundle = dict(
        id="b", entityId="e1", available=True, downloadSystem="ls_zip", filesize=7
    )
    order = {
        "newRecords": {"1": "e1", "x": "e9"},
        "duplicateProducts": [],
        "failed": [make_ready_download(2, errorMessage="gone")],
        "availableDownloads": [make_ready_download("1")],
    }
    data_dir = make_tables(
        order_exchanges=[
            *[
                make_exchange(
                    1, "options", [bundle, bundle | {"filesize": "big"}, {"id": "b"}, 7]
                )
            ]
            * 2,
            make_exchange(2, "request", order, http_status=None),
            make_exchange(
                3,
                "request",
                {
                    "preparingDownloads": [1],
                    "availableDownloads": [make_ready_download(3)],
                },
            ),
            make_exchange(
                4,
                "retrieve",
                make_available_response(
                    make_ready_download(8, entityId=None),
                    make_ready_download(9, url=None),
                ),
                1,
                5,
            ),
            make_exchange(5, "request", order, error="RATE_LIMIT"),
            make_exchange(6, "request", order, http_status=401),
            make_exchange(7, "retrieve", None, body='{"data": {"available": ['),
        ]
    ).data_dir
    for _ in range(2):
        entries_df = orders.landsat_order_placement(spark, data_dir, workspace.location)
    output_tables = Tables(spark, workspace.location)
    assert entries_df.count() == 6
    assert sorted_rows(output_tables["download_options"]) == [
        ("e1", "b", True, "ls_zip", None),
        ("e1", "b", True, "ls_zip", 7),
    ]
    assert sorted_rows(
        output_tables["order_records"], "download_id", "entity_id", "status"
    ) == [(1, "e1", "new"), (2, "e2", "failed")]
    assert sorted_rows(
        output_tables["download_tickets"], "poll_no", "download_id", "entity_id", "url"
    ) == [(None, 1, "e1", "u1"), (5, 8, None, "u8")]
    quarantine_df = workspace.table("quarantine").read()
    assert sorted_rows(quarantine_df, "exchange_id", "reason", "error_message") == [
        *[(1, "missing_entity_id", None)] * 2,
        (2, "missing_download_id", None),
        (4, "missing_url", None),
        (5, "service_error", "slow down"),
        (6, "http_error", None),
        (7, "unreadable", None),
    ]


def test_polling_stops_when_all_downloads_are_ready_or_failed(
    spark, make_tables, workspace, tmp_path
):
    def make_order_response(*download_ids, **overrides):
        return {
            "newRecords": {n: f"e{n}" for n in download_ids},
            "preparingDownloads": [{}],
        } | overrides

    refused_download = make_ready_download(4, errorMessage="withdrawn")
    data_dir = make_tables(
        order_exchanges=[
            make_exchange(
                1, "request", make_order_response(1, 2, 3, failed=[refused_download])
            ),
            make_exchange(
                2,
                "retrieve",
                make_available_response(
                    make_ready_download(1),
                    make_ready_download(4),
                    make_ready_download(9),
                ),
                1,
                1,
            ),
            make_exchange(3, "retrieve", None, 1, 2, error="RATE_LIMIT"),
            make_exchange(
                40,
                "retrieve",
                make_available_response(
                    make_ready_download(1, url="new"),
                    make_ready_download(2),
                    make_ready_download(3),
                ),
                1,
                3,
            ),
            make_exchange(
                5,
                "retrieve",
                make_available_response(make_ready_download(2, url="too late")),
                1,
                4,
            ),
            make_exchange(6, "request", make_order_response(5, 6), 2),
            make_exchange(
                7,
                "retrieve",
                make_available_response(make_ready_download(5, entityId="e1")),
                2,
                1,
            ),
            make_exchange(8, "retrieve", make_available_response(), 2, 2),
            make_exchange(
                9, "request", make_order_response(7, preparingDownloads=[]), 3
            ),
            make_exchange(
                10, "retrieve", make_available_response(make_ready_download(7)), 3
            ),
        ],
        landsat_scenes=[scene(1, landsat_id()), scene(2)],
        transfer_replies=[*replies("u1", 503, 200), *replies("u5", 200, body=b"other")],
    ).data_dir
    archive_root = tmp_path / "root"
    for expected_resumed in (0, 2):
        result_df = orders.landsat_order_fulfilment(
            spark, data_dir, workspace.location, archive_root
        )
        assert sorted_rows(result_df.drop("rel_path", "sha256")) == [
            (1, 1, 3, "u1", "saved", 4),
            (1, 2, 3, "u2", "failed", None),
            (1, 3, 3, "u3", "unmatched", None),
            (1, 4, 3, None, "refused", None),
            (2, 5, 2, "u5", "saved", 5),
            (2, 6, 2, None, "waiting", None),
            (3, 7, 0, None, "waiting", None),
        ]
        assert (
            workspace.table("transfers").read().where("resumed").count()
            == expected_resumed
        )
    assert (archive_root / landsat_path(landsat_id())).read_bytes() in (
        b"data",
        b"other",
    )
    assert sorted_rows(
        workspace.table("refused_downloads").read(), "error_message"
    ) == [("withdrawn",)]
    assert sorted_rows(workspace.table("failed_calls").read(), "error_message") == [
        ("slow down",)
    ]


def test_state_partitions_are_capped_at_core_count(
    spark, make_tables, workspace, monkeypatch
):
    def raise_with_partitions(_, partitions):
        raise InterruptedError(partitions)

    monkeypatch.setattr(order_state, "state_session", raise_with_partitions)
    num_cores = spark.sparkContext.defaultParallelism
    order_response = {"newRecords": {1: "e1"}, "preparingDownloads": [{}]}
    order_ids = range(2 * num_cores * order_state.ORDERS_PER_PARTITION)
    tables = make_tables(
        order_exchanges=[
            make_exchange(n, "request", order_response, n) for n in order_ids
        ]
    )
    parsed_replies = OrderReplies.read(tables["order_exchanges"])
    with pytest.raises(InterruptedError) as exc_info:
        order_state.track_orders(parsed_replies, None, lambda _: None, workspace)
    assert exc_info.value.args == (num_cores,)


def test_ticket_matches_first_scene_with_same_sensor_and_entity_id(spark, make_tables):
    first_id, second_id, relisted_id = (
        landsat_id(tier=tier) for tier in ("RT", "T1", "T2")
    )
    display_ids = [landsat_id("LC09"), "LC08_short", first_id, second_id, first_id]
    scenes = [
        scene(i, display_id, entity_id="e1") for i, display_id in enumerate(display_ids)
    ]
    data_dir = make_tables(
        landsat_scenes=[
            *scenes,
            scene(8, relisted_id, entity_id="e2"),
            scene(9, relisted_id),
        ],
        download_tickets=[
            ticket(1, None),
            ticket(2, None),
            ticket(3, None, entity_id=None),
        ],
    ).data_dir
    assert sorted_rows(orders.landsat_ticket_lookup(spark, data_dir)) == [
        (1, 1, True, first_id, landsat_path(first_id)),
        (1, 2, False, None, None),
        (1, 3, False, None, None),
    ]


def test_wait_time_is_measured_from_first_record_to_first_ticket(spark, make_tables):
    def make_ticket_at(download_id, offset_seconds):
        return ticket(download_id, seen_at=NOON + timedelta(seconds=offset_seconds))

    duplicate_record = record(1, ordered_at=NOON + timedelta(days=1))
    data_dir = make_tables(
        order_records=[
            *map(record, (1, 2, 3, 4)),
            duplicate_record,
            record(5, "failed"),
        ],
        download_tickets=[
            make_ticket_at(1, 60),
            make_ticket_at(1, 1.5),
            make_ticket_at(2, -3),
            make_ticket_at(3, 90),
            make_ticket_at(5, 999),
        ],
    ).data_dir
    assert sorted_rows(orders.order_wait_times(spark, data_dir)) == [
        ("download-LC08", NOON.date(), 4, 3, 1.5, 90)
    ]
