"""Landsat ordering: product availability, ticket-to-order matching and order progress.

An order lists its downloads as *records*. The service reports ready downloads as *tickets*, which
are repeated in every poll and mixed with those of other orders that share the same label.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, lit, min_by

from scenecat import missions
from scenecat.functions import names
from scenecat.functions.dates import seconds_between, utc_date
from scenecat.operators.landsat_search import get_latest_listings
from scenecat.operators.ranking import exact_percentiles
from scenecat.operators.runtime_filter import build_bloom_filter
from scenecat.operators.skew import lookup

DOWNLOAD_KEY = ("order_id", "download_id")

# Record statuses of downloads that the service will deliver.
AWAITED_STATUSES = ("new", "duplicate")


def filter_usable_options(options: DataFrame) -> DataFrame:
    """Return the download options that are available as a full bundle."""
    return options.where(
        col("available") & (col("download_system") == missions.BUNDLE_SYSTEM)
    )


def available_products(options: DataFrame) -> DataFrame:
    """Return the distinct ``entity_id`` and ``product_id`` pairs that can be ordered."""
    return filter_usable_options(options).select("entity_id", "product_id").distinct()


def filter_awaited_records(records: DataFrame) -> DataFrame:
    """Return the order records for which a ticket is expected."""
    return records.where(col("status").isin(*AWAITED_STATUSES))


def downloads(records: DataFrame) -> DataFrame:
    """Return one row per download, with its ``label`` and whether any of its records ``failed``."""
    return records.groupBy(*DOWNLOAD_KEY).agg(
        F.min("label").alias("label"),
        bool_or(col("status") == "failed").alias("failed"),
    )


def get_outstanding_downloads(
    records: DataFrame, tickets: DataFrame, preparing_orders: DataFrame
) -> DataFrame:
    """Return the downloads of ``preparing_orders`` that neither failed nor were ready immediately."""
    awaited = lookup(
        downloads(records).where("NOT failed"),
        preparing_orders,
        ["order_id"],
        "left_semi",
    )
    immediate_tickets = tickets.where("poll_no IS NULL")
    return awaited.join(immediate_tickets, list(DOWNLOAD_KEY), "left_anti").drop(
        "failed"
    )


def match_tickets(tickets: DataFrame, records: DataFrame) -> DataFrame:
    """Return the earliest ticket of each download that its order awaits or was ready immediately."""
    awaited = (
        filter_awaited_records(records)
        .groupBy(*DOWNLOAD_KEY)
        .agg(lit(True).alias("awaited"))
    )
    accepted_tickets = lookup(tickets, awaited, DOWNLOAD_KEY, "left").where(
        "poll_no IS NULL OR awaited"
    )
    return get_earliest_tickets(accepted_tickets)


def get_earliest_tickets(accepted_tickets: DataFrame) -> DataFrame:
    """Deduplicate to the earliest ticket per download, with the ticket count as ``listings``."""
    earliest = expr("min(struct(seen_at, url, entity_id IS NULL, entity_id, label))")
    per_download = accepted_tickets.groupBy(*DOWNLOAD_KEY).agg(
        earliest.alias("first"), count("*").alias("listings")
    )
    return per_download.select(
        *DOWNLOAD_KEY,
        "first.label",
        "first.entity_id",
        "first.url",
        "first.seen_at",
        "listings",
    )


def match_tickets_for_entities(
    entities: DataFrame, tickets: DataFrame, records: DataFrame
) -> DataFrame:
    """Run ``match_tickets`` for at least the given ``entities``, without shuffling the full history.

    A download's tickets may reference different entities, so they are kept or dropped together.
    """
    entity_tickets = tickets.where(build_bloom_filter(entities.select("entity_id")))
    download_filter = build_bloom_filter(entity_tickets.select("download_id"))
    return match_tickets(tickets.where(download_filter), records.where(download_filter))


def build_download_filter(entities: DataFrame, tickets: DataFrame) -> Column:
    """Build a Bloom filter matching each ``download_id`` with a ticket for one of ``entities``."""
    entity_tickets = tickets.where(build_bloom_filter(entities.select("entity_id")))
    return build_bloom_filter(entity_tickets.select("download_id"))


def get_latest_urls(matched_tickets: DataFrame) -> DataFrame:
    """Return the latest ``url`` for each ``label`` and ``entity_id``, across all orders."""
    return matched_tickets.groupBy("label", "entity_id").agg(
        expr("max(struct(seen_at, url)).url AS url")
    )


def build_ticket_scene_lookup(scenes: DataFrame) -> DataFrame:
    """Map each ``label`` and ``entity_id`` to the first ``display_id`` listed for that sensor."""
    listings = get_latest_listings(
        scenes.select("source_pos", "display_id", "entity_id")
    )
    label = names.order_label(names.landsat_satellite("display_id"))
    return (
        listings.where(names.landsat_well_formed("display_id"))
        .groupBy(label.alias("label"), "entity_id")
        .agg(min_by("display_id", "first_pos").alias("display_id"))
    )


def resolve_ticket_paths(
    matched_tickets: DataFrame, scene_lookup: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Resolve each ticket's scene and archive path from the ``build_ticket_scene_lookup`` output."""
    return lookup(matched_tickets, scene_lookup, ["label", "entity_id"], "left").select(
        *DOWNLOAD_KEY,
        col("display_id").isNotNull().alias("matched"),
        "display_id",
        names.landsat_archive_path("display_id").alias("rel_path"),
        *carry,
    )


def order_progress(records: DataFrame, tickets: DataFrame) -> DataFrame:
    """Count the requested, received, failed and remaining downloads for each order."""
    orders = (
        downloads(records)
        .groupBy("order_id")
        .agg(
            F.min("label").alias("label"),
            count("*").alias("requested"),
            count_if("failed").alias("failed"),
        )
    )
    received = (
        match_tickets(tickets, records)
        .groupBy("order_id")
        .agg(count("*").alias("received"))
    )
    return (
        orders.join(received, "order_id", "left")
        .fillna({"received": 0})
        .selectExpr(
            "order_id",
            "label",
            "requested",
            "received",
            "failed",
            "requested - received - failed AS remaining",
            "remaining <= 0 AS complete",
        )
    )


def wait_times(records: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return download counts and wait time percentiles per label and order date."""
    awaited = (
        filter_awaited_records(records)
        .groupBy(*DOWNLOAD_KEY)
        .agg(F.min("ordered_at").alias("ordered_at"), F.min("label").alias("label"))
    )
    ready = tickets.groupBy(*DOWNLOAD_KEY).agg(F.min("seen_at").alias("seen_at"))
    waits = awaited.join(ready, list(DOWNLOAD_KEY), "left").select(
        *DOWNLOAD_KEY,
        "label",
        utc_date("ordered_at").alias("order_date"),
        seconds_between("ordered_at", "seen_at").alias("wait"),
    )
    group_keys = ["label", "order_date"]
    percentiles = {"p50_seconds": 50, "p95_seconds": 95}
    download_counts = waits.groupBy(*group_keys).agg(count("*").alias("download_count"))
    return download_counts.join(
        exact_percentiles(waits, group_keys, "wait", percentiles), group_keys, "left"
    ).selectExpr(
        *group_keys,
        "download_count",
        "coalesce(value_count, 0) AS ready_count",
        *percentiles,
    )
