"""Jobs that process the account's Landsat order history and download tickets."""

from pyspark.sql import DataFrame, SparkSession

from scenecat.operators import orders
from scenecat.sinks.store import Workspace
from scenecat.sources.order_replies import OrderReplies
from scenecat.sources.tables import Tables
from scenecat.workflows.downloading import Downloader
from scenecat.workflows.fulfilment import fulfil_orders


def landsat_order_placement(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Parse order service responses into download option, order record and ticket tables."""
    responses = OrderReplies.read(Tables(spark, data_dir)["order_exchanges"])
    Workspace(spark, work_dir).publish(
        download_options=responses.options,
        order_records=responses.records,
        download_tickets=responses.tickets,
        quarantine=responses.quarantine,
    )
    return responses.entries


def landsat_order_fulfilment(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Process each order's polls until every download is ready or failed; fetch the ready ones."""
    return fulfil_orders(
        Downloader(Tables(spark, data_dir), Workspace(spark, work_dir), root)
    )


def landsat_available_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bundles that can be ordered for each Landsat entity."""
    return orders.available_products(Tables(spark, data_dir)["download_options"])


def landsat_ticket_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match ready downloads to their orders, deduplicated across polls."""
    tables = Tables(spark, data_dir)
    return orders.match_tickets(tables["download_tickets"], tables["order_records"])


def landsat_ticket_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each accepted ticket's scene and archive path, flagging tickets with no scene."""
    scene_lookup = orders.build_ticket_scene_lookup(
        Tables(spark, data_dir)["landsat_scenes"]
    )
    return orders.resolve_ticket_paths(
        landsat_ticket_match(spark, data_dir), scene_lookup
    )


def landsat_order_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ready, failed and pending downloads for each order."""
    tables = Tables(spark, data_dir)
    return orders.order_progress(tables["order_records"], tables["download_tickets"])


def order_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long ordered downloads take to become ready, per sensor and day."""
    tables = Tables(spark, data_dir)
    return orders.wait_times(tables["order_records"], tables["download_tickets"])
