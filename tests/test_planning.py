"""Tests for tile and search time series, checked against hand-computed rows."""

from datetime import date, timedelta

from scenecat.plans import planning
from tests.builders import NOON, day, product, sorted_rows, s2_name, search, sensed

JANUARY_START = date(2024, 1, 1)


def test_monthly_availability_uses_latest_record_per_product(spark, make_tables):
    rows = [
        product(1, cloud_cover=0, modified_at=NOON + timedelta(hours=1)),
        product(2, product_id="p1", cloud_cover=90),
        product(3, cloud_cover=None, content_length=None),
        sensed(4, 1, cloud_cover=20, content_length=-5),
        sensed(5, 22, cloud_cover=-1),
        product(6, tile_id=None),
    ]
    monthly_df = planning.tile_monthly_availability(
        spark, make_tables(cdse_products=rows).data_dir
    )
    assert sorted_rows(monthly_df.drop("tile_id", "product_type")) == [
        (JANUARY_START, 3, 2, 1, 10, 100),
        (date(2024, 2, 1), 1, 1, 0, None, 100),
    ]


def test_reports_only_gaps_longer_than_thirty_days(spark, make_tables):
    observations = [
        (-50, 99),
        (0, 5),
        (30, 0),
        (30, 99),
        (40, None),
        (50, 20),
        (50, 20),
        (61, 19.9),
    ]
    rows = [
        sensed(i, days, cloud_cover=cloud)
        for i, (days, cloud) in enumerate(observations)
    ]
    gaps_df = planning.tile_clear_gaps(spark, make_tables(cdse_products=rows).data_dir)
    assert sorted_rows(gaps_df) == [("32TPS", day(30), day(61), 31, 2)]


def test_clearest_scenes_are_selected_after_deduplication(spark, make_tables):
    rows = [
        product(1, name=s2_name("N0400"), cloud_cover=0),
        product(2, name=s2_name("N0500"), cloud_cover=90),
        *(sensed(i, days) for i, days in [(3, 1), (4, 0), (5, 0), (6, 2)]),
        product(7, cloud_cover=None),
    ]
    selected_df = planning.clearest_scenes_per_month(
        spark, make_tables(cdse_products=rows).data_dir
    )
    assert sorted_rows(selected_df, "month_start", "pick_no", "source_pos") == [
        (JANUARY_START, 1, 4),
        (JANUARY_START, 2, 5),
        (JANUARY_START, 3, 3),
    ]


def test_cloud_cover_limits_are_exclusive(spark, make_tables):
    rows = [
        product(1),
        product(2, cloud_cover=20, content_length=0),
        sensed(3, 1, cloud_cover=99),
    ]
    rows += [product(4, cloud_cover=100), product(5, cloud_cover=None)]
    tradeoff_df = planning.cloud_limit_tradeoff(
        spark, make_tables(cdse_products=rows).data_dir
    )
    assert sorted_rows(tradeoff_df.drop("tile_id")) == [
        (10, 0, 0, 0),
        (20, 1, 1, 100),
        *((limit, 2, 1, 100) for limit in range(30, 100, 10)),
        (100, 3, 2, 200),
    ]


def test_thinning_interval_is_measured_from_last_selected_scene(spark, make_tables):
    observations = [
        (0, 9),
        (0, 3),
        (0, 3),
        (9, 0),
        (10, 5),
        (19, 5),
        (20, None),
        (21, 20),
        (22, 5),
    ]
    rows = [
        sensed(i, days, cloud_cover=cloud)
        for i, (days, cloud) in enumerate(observations)
    ]
    selected_df = planning.tile_series_thinning(
        spark, make_tables(cdse_products=rows).data_dir
    )
    assert sorted_rows(selected_df.drop("tile_id")) == [
        (1, day(0), 1),
        (2, day(10), 4),
        (3, day(22), 8),
    ]


def test_merges_overlapping_date_ranges(spark, make_tables):
    day_ranges = [(0, 9), (0, 9), (2, 3), (9, 12), (13, 13), (20, 12)]
    rows = [
        search(i, aoi_id="a", date_start=day(start), date_end=day(end))
        for i, (start, end) in enumerate(day_ranges)
    ]
    merged_df = planning.search_window_merge(
        spark, make_tables(searches=[*rows, search(9)]).data_dir
    )
    assert sorted_rows(merged_df) == [
        ("cdse", "a", day(0), day(12), 4),
        ("cdse", "a", day(13), day(13), 1),
    ]
