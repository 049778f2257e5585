"""Streaming queries over orders, download tickets, host responses and newly archived files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    floor,
    lag,
    octet_length,
    unix_seconds,
    when,
    window,
)

from scenecat.functions.dates import seconds_between
from scenecat.operators.orders import DOWNLOAD_KEY, filter_awaited_records
from scenecat.sinks.hosts import RETRY_STATUSES
from scenecat.streaming.repeats import deduplicate_by_key

OVERDUE_SECONDS = 3_600
SESSION_GAP_SECONDS = 1_800


def dispatch_tickets(tickets: DataFrame, order_records: DataFrame) -> DataFrame:
    """Emit each accepted download once; a polled ticket waits for its matching order record.

    Both sides are deduplicated before the join, so its state holds one row per download and side.
    """
    join_key = list(DOWNLOAD_KEY)
    columns = [*join_key, "url", "entity_id"]
    flagged_df = tickets.selectExpr(*columns, "poll_no IS NOT NULL AS polled")
    deduplicated_df = deduplicate_by_key(flagged_df, [*join_key, "polled"])
    awaited_df = deduplicate_by_key(
        filter_awaited_records(order_records).select(join_key), join_key
    )
    accepted_df = deduplicated_df.where("NOT polled").unionByName(
        deduplicated_df.where("polled").join(awaited_df, join_key)
    )
    return accepted_df.dropDuplicates(join_key).select(columns)


def download_states(order_records: DataFrame, tickets: DataFrame) -> DataFrame:
    """Aggregate events per download into a ``state`` of ``missing``, ``late`` or null (on time).

    The state is updated as data arrives, so a late-arriving ticket issued on time resets it to null.
    """
    events_df = (
        filter_awaited_records(order_records)
        .select(*DOWNLOAD_KEY, "ordered_at")
        .unionByName(tickets.select(*DOWNLOAD_KEY, "seen_at"), allowMissingColumns=True)
    )
    downloads_df = events_df.groupBy(*DOWNLOAD_KEY).agg(
        F.min("ordered_at").alias("ordered_at"), F.min("seen_at").alias("first_seen_at")
    )
    state = when(
        expr("ordered_at IS NOT NULL AND first_seen_at IS NULL"), "missing"
    ).when(seconds_between("ordered_at", "first_seen_at") > OVERDUE_SECONDS, "late")
    return downloads_df.withColumn("state", state)


def aggregate_archive_activity(files: DataFrame) -> DataFrame:
    """Aggregate file statistics per archive and time bucket (``slot``) of ``SESSION_GAP_SECONDS``.

    Files in the same bucket always belong to the same session. A session window would send all of
    a busy archive to one task and could not handle late data without rewriting every session.
    """
    time_bucket = floor(unix_seconds("modified_at") / SESSION_GAP_SECONDS).alias("slot")
    return files.groupBy("outdir", time_bucket).agg(
        F.min("modified_at").alias("first_at"),
        F.max("modified_at").alias("last_at"),
        count("*").alias("file_count"),
        count_if(col("size_bytes") == 0).alias("empty_count"),
        F.sum("size_bytes").alias("total_bytes"),
    )


def build_download_sessions(activity: DataFrame) -> DataFrame:
    """Sessionize the stored time buckets from ``aggregate_archive_activity`` (at most 48 a day)."""
    archive_window = Window.partitionBy("outdir").orderBy("slot")
    gap_seconds = seconds_between(lag("last_at").over(archive_window), "first_at")
    sessionized_df = activity.withColumn(
        "after_gap", gap_seconds > SESSION_GAP_SECONDS
    ).withColumn("session_no", count_if("after_gap").over(archive_window))
    sessions_df = sessionized_df.groupBy("outdir", "session_no").agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        *(
            F.sum(name).alias(name)
            for name in ("file_count", "empty_count", "total_bytes")
        ),
    )
    return sessions_df.drop("session_no")


def transfer_health(responses: DataFrame) -> DataFrame:
    """Aggregate response metrics per service over a one-hour window sliding every 15 minutes."""
    body_size = octet_length("body")
    is_success = ((col("http_status") == 200) & (body_size > 0)).eqNullSafe(True)
    is_retryable = col("http_status").isNull() | col("http_status").isin(
        *RETRY_STATUSES
    )
    windowed_df = responses.groupBy(
        "service", window("replied_at", "1 hour", "15 minutes")
    ).agg(
        count("*").alias("reply_count"),
        count_if(is_retryable).alias("retryable_count"),
        (count_if(~is_success) / count("*")).alias("error_rate"),
        F.sum(when(is_success, body_size).otherwise(0)).alias("good_bytes"),
    )
    return windowed_df.withColumn("window", col("window.start")).withColumnRenamed(
        "window", "window_start"
    )
