"""Tests for ties, nulls and boundaries in streaming jobs against hand-computed expected rows."""

from datetime import UTC, datetime, timedelta

import pytest

from scenecat.plans import streams
from tests.builders import (
    NOON,
    day,
    product,
    record,
    replies,
    sorted_rows,
    s2_name,
    search,
    ticket,
)

ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def result_of(spark, make_tables, configure):
    configure({"spark.sql.shuffle.partitions": "2"})
    return lambda job, **table_rows: job(spark, make_tables(**table_rows).data_dir)


def test_latest_baseline_breaks_ties_by_last_source_position(result_of):
    rows = [
        product(i, name=s2_name(b)) for i, b in enumerate(["N0500", "N0500", "N0400"])
    ]
    rows += [
        product(3, name=s2_name("N0600"), product_type=None),
        product(4, name="a_b_c_d_e"),
    ]
    rows += [product(5, name="a_b_c__e_")]
    assert sorted_rows(
        result_of(streams.stream_latest_baseline, cdse_products=rows)
    ) == [
        ("S2A_MSIL1C_20240110T120000_R022_T32TPS", "N0500", 1, "p1", 3, 2),
        ("a_b_c_e_", "", 5, "p5", 1, 1),
    ]


def test_search_alerts_fire_once_per_product_published_after_submission(result_of):
    rows = [product(1), product(2, published_at=None)]
    rows += [
        product(i, product_id="twice", name="odd", published_at=NOON + ONE_MICROSECOND)
        for i in (3, 4)
    ]
    rows += [product(5, published_at=NOON + ONE_MICROSECOND, cloud_cover=90)]
    searches = [search(1, submitted_at=NOON, ron_list=["R999"]), search(2, "m2m")]
    searches += [search(3, submitted_at=NOON - ONE_MICROSECOND, outdir="/a")]
    alerts_df = result_of(
        streams.stream_search_alerts, cdse_products=rows, searches=searches
    )
    assert sorted_rows(alerts_df) == [
        (1, "twice", None),
        (3, "p1", "/a"),
        (3, "twice", "/a"),
    ]


def test_daily_tile_counts_split_at_utc_midnight_and_ignore_unknown_cloud_cover(
    result_of,
):
    midnight = datetime(2024, 1, 11, tzinfo=UTC)
    rows = [product(1, cloud_cover=100), product(2, product_id="p1", cloud_cover=-1)]
    rows += [
        product(3, sensing_time=midnight - ONE_MICROSECOND, cloud_cover=None),
        product(4, tile_id=None),
    ]
    rows += [product(5, sensing_time=midnight, cloud_cover=100.5)]
    assert sorted_rows(
        result_of(streams.stream_daily_tile_counts, cdse_products=rows)
    ) == [("32TPS", day(0), 3, 2, 100), ("32TPS", day(1), 1, 1, None)]


def test_download_is_late_only_when_over_one_hour_after_first_record(result_of):
    deadline = NOON + timedelta(hours=1)
    records = [
        record(1),
        record(2),
        record(2, "duplicate", ordered_at=deadline),
        record(3),
    ]
    tickets = [
        ticket(1, None, seen_at=deadline),
        *(ticket(n, seen_at=deadline + ONE_MICROSECOND) for n in (1, 2)),
    ]
    overdue_df = result_of(
        streams.stream_overdue_downloads,
        order_records=[*records, record(4, "failed")],
        download_tickets=[*tickets, ticket(3, order_id=2)],
    )
    assert sorted_rows(overdue_df, "download_id", "state") == [
        (2, "late"),
        (3, "missing"),
    ]


def test_each_response_is_counted_in_four_sliding_windows(result_of):
    rows = replies("a", None, 200) + replies("b", 200, body=None) + replies("c", 404)
    rows[-1]["replied_at"] = NOON - ONE_MICROSECOND
    health_df = result_of(streams.stream_transfer_health, transfer_replies=rows)
    minute_expr = (
        f"(unix_seconds(window_start) - {NOON.timestamp():.0f}) DIV 60 AS minute"
    )
    metric_columns = ("reply_count", "retryable_count", "error_rate", "good_bytes")
    assert sorted_rows(health_df.selectExpr(minute_expr, *metric_columns)) == [
        (-60, 1, 0, 1, 0),
        *((start, 4, 1, 0.75, 4) for start in (-45, -30, -15)),
        (0, 3, 1, 2 / 3, 4),
    ]
