"""Streaming jobs that process all available input and then return the stored result.

Rerunning a job with the same ``work_dir`` reads only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from scenecat.missions import CDSE
from scenecat.operators.orders import DOWNLOAD_KEY
from scenecat.sinks.store import Workspace
from scenecat.sources.tables import Tables
from scenecat.streaming import catalog, downloads, runs
from scenecat.workflows.searching import build_search_criteria


def stream_cdse_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert CDSE responses into a product table, handling out-of-order arrival."""
    responses = Tables(spark, data_dir).stream("search_responses")
    value_columns = (
        "name",
        "product_type",
        "cloud_cover",
        "sensing_time",
        "modified_at",
    )
    products = catalog.upsert_products(responses, Workspace(spark, work_dir))
    return products.select("product_id", "response_id", *value_columns)


def stream_latest_baseline(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Track the latest processing baseline of each Sentinel-2 scene."""
    scenes = catalog.latest_baselines(Tables(spark, data_dir).stream("cdse_products"))
    return runs.upsert_into(
        scenes, Workspace(spark, work_dir), "latest_baselines", ["scene_key"]
    )


def stream_search_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Emit one alert per saved search and newly published product that matches it."""
    tables = Tables(spark, data_dir)
    products = tables.stream("cdse_products")
    alerts = catalog.search_alerts(build_search_criteria(tables, CDSE), products)
    return runs.append_to(alerts, Workspace(spark, work_dir), "alerts")


def stream_daily_tile_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain daily availability counts per tile, accepting arbitrarily late data."""
    counts = catalog.daily_tile_counts(Tables(spark, data_dir).stream("cdse_products"))
    key_columns = ["tile_id", "sensing_date"]
    return runs.upsert_into(
        counts, Workspace(spark, work_dir), "daily_tile_counts", key_columns
    )


def stream_ticket_dispatch(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append each ready Landsat download to the transfer queue exactly once, without polling."""
    tables = Tables(spark, data_dir)
    tickets = tables.stream("download_tickets")
    records = tables.stream("order_records")
    ready_downloads = downloads.dispatch_tickets(tickets, records)
    return runs.append_to(ready_downloads, Workspace(spark, work_dir), "transfer_queue")


def stream_overdue_downloads(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Flag the ordered downloads that were not ready within an hour."""
    tables = Tables(spark, data_dir)
    records = tables.stream("order_records")
    tickets = tables.stream("download_tickets")
    states = downloads.download_states(records, tickets)
    stored = runs.upsert_into(
        states, Workspace(spark, work_dir), "download_states", DOWNLOAD_KEY
    )
    return stored.where("state IS NOT NULL")


def stream_download_sessions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sessionize each archive's downloads by file arrival time."""
    activity = downloads.aggregate_archive_activity(
        Tables(spark, data_dir).stream("archive_inventory")
    )
    stored = runs.upsert_into(
        activity, Workspace(spark, work_dir), "activity", ["outdir", "slot"]
    )
    return downloads.build_download_sessions(stored)


def stream_transfer_health(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Track each host's error rate and volume over a one-hour sliding window to detect outages."""
    metrics = downloads.transfer_health(
        Tables(spark, data_dir).stream("transfer_replies")
    )
    key_columns = ["service", "window_start"]
    return runs.upsert_into(
        metrics, Workspace(spark, work_dir), "transfer_health", key_columns
    )
