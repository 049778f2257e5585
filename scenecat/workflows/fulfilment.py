"""Fulfil Landsat orders using the live ordering service or its recorded responses."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from scenecat.functions import names
from scenecat.missions import BUNDLE_SYSTEM, M2M
from scenecat.operators import fetch, orders
from scenecat.operators.orders import DOWNLOAD_KEY
from scenecat.operators.ranking import top_n_per_group
from scenecat.operators.skew import lookup
from scenecat.session import materialize, run_concurrently
from scenecat.sinks.store import Workspace
from scenecat.sources import ordering
from scenecat.sources.order_replies import OrderReplies
from scenecat.sources.services import ServiceClient
from scenecat.sources.tables import Tables
from scenecat.streaming.orders import track_orders
from scenecat.workflows.downloading import Downloader


def fulfil_orders(downloader: Downloader) -> DataFrame:
    """Replay ``order_exchanges`` and return one row per download.

    Each scene is fetched after the poll that reports it ready. A download that is still
    ``waiting`` is picked up by a later run, once more polls have been recorded. Writes
    ``refused_downloads`` and ``failed_calls`` to the workspace, both with the service's error
    message.
    """
    tables = downloader.tables
    workspace = downloader.workspace
    replies = OrderReplies.read(tables["order_exchanges"])
    poller, scene_lookup = run_concurrently(
        tables.spark,
        lambda: ordering.RecordedPoller(replies),
        lambda: materialize(orders.build_ticket_scene_lookup(tables["landsat_scenes"])),
    )
    batch_outcomes = []

    def resolve_paths(tickets: DataFrame) -> DataFrame:
        return orders.resolve_ticket_paths(
            orders.get_earliest_tickets(tickets), scene_lookup, carry=["url"]
        )

    def download_batch(tickets: DataFrame) -> None:
        files = (
            resolve_paths(tickets).where("matched").select("url", "rel_path").distinct()
        )
        manifest_cols = {
            "outdir": lit(""),
            "service": lit(M2M),
            "source_ref": col("url"),
        }
        batch_outcomes.append(
            downloader.transfer(
                files.withColumns(manifest_cols), replace_once_per=["url"]
            )
        )

    with workspace.publishing(
        refused_downloads=replies.refusals,
        failed_calls=replies.quarantine.where("kind IS NULL"),
    ):
        tracked = track_orders(replies, poller, download_batch, workspace)

    file_key = ["url", "rel_path"]
    outcomes = top_n_per_group(
        reduce(DataFrame.union, batch_outcomes), file_key, ["resumed"], 1, "attempt"
    )
    outcomes = workspace.table("transfers").replace(outcomes.drop("attempt"))
    downloads = orders.downloads(replies.records)
    downloads = downloads.join(
        resolve_paths(tracked.tickets), list(DOWNLOAD_KEY), "left"
    )
    with_poll_counts = lookup(
        downloads, tracked.orders.select("order_id", "polls"), ["order_id"], "left"
    )
    return lookup(with_poll_counts, outcomes, file_key, "left").selectExpr(
        *DOWNLOAD_KEY,
        "coalesce(polls, 0) AS order_polls",
        *file_key,
        """CASE WHEN url IS NULL THEN if(failed, 'refused', 'waiting')
                WHEN rel_path IS NULL THEN 'unmatched' ELSE status END AS status""",
        "size_bytes",
        "sha256",
    )


def run_live_orders(downloader: Downloader, checked_results: DataFrame) -> Tables:
    """Order, poll and download the pending scenes from ``fetch.check_landsat_archive``.

    Each scene is downloaded as soon as it is ready, without waiting for the others. Returns the
    tables updated with these orders' options, records and tickets. Writes ``undelivered`` to the
    workspace: the scenes that were ``refused`` or whose API calls ``failed``, each with the
    service's ``error``.
    """
    workspace = downloader.workspace
    client = ServiceClient(downloader.host, workspace)
    dataset = names.sensor_dataset(names.landsat_satellite("display_id"))
    pending_scenes = checked_results.where("selected AND NOT held").withColumn(
        "dataset", dataset
    )
    option_calls = ordering.download_options(
        pending_scenes.where("dataset IS NOT NULL"), client
    )
    options = option_calls.replies.options
    plan = fetch.plan_landsat_fetch(checked_results, options)
    order_calls = ordering.place_orders(
        fetch.landsat_order_items(plan, options), client
    )
    order_replies = order_calls.replies

    def download_batch(tickets: DataFrame) -> None:
        manifest = downloader.landsat_manifest(
            plan, orders.get_earliest_tickets(tickets)
        )
        downloader.transfer(manifest.where("url IS NOT NULL"))

    tracked = track_orders(
        order_replies,
        ordering.LivePoller(order_replies, client),
        download_batch,
        workspace,
    )
    poll_outcomes = order_calls.outcomes.drop("error").join(tracked.orders, "order_id")
    poll_failures = order_calls._replace(outcomes=poll_outcomes).failed_scenes
    refused = order_replies.refusals.select(
        "entity_id", "error_message", lit("refused")
    )
    resolved_ids = tracked.tickets.select("entity_id").union(
        refused.select("entity_id")
    )
    failed = poll_failures.union(option_calls.failed_scenes).union(
        order_calls.failed_scenes
    )
    failed = failed.join(resolved_ids, "entity_id", "left_anti").withColumn(
        "status", lit("failed")
    )
    workspace.publish(undelivered=failed.union(refused))

    # Add placeholder options so that scenes whose options request failed stay in the fetch plan.
    placeholder_options = option_calls.failed_scenes.select("entity_id").withColumns(
        {
            "product_id": lit(""),
            "available": lit(True),
            "download_system": lit(BUNDLE_SYSTEM),
        }
    )
    return downloader.tables.replacing(
        download_options=options.unionByName(
            placeholder_options, allowMissingColumns=True
        ),
        order_records=order_replies.records,
        download_tickets=tracked.tickets,
    )


def with_undelivered_status(outcomes: DataFrame, workspace: Workspace) -> DataFrame:
    """Set the status and error of ``no_ticket`` scenes from the ``undelivered`` table."""
    undelivered_by_entity = workspace.table("undelivered").read().groupBy("entity_id")
    reasons = undelivered_by_entity.agg(
        F.min(struct("status", "error")).alias("reason")
    )
    is_undelivered = "status = 'no_ticket' AND reason IS NOT NULL"
    updated = lookup(outcomes, reasons, ["entity_id"], "left").withColumns(
        {
            name: expr(f"if({is_undelivered}, reason.{name}, {name})")
            for name in ("status", "error")
        }
    )
    return updated.select(outcomes.columns)
