"""Order Landsat scenes from the live service, and poll orders live or from recorded replies.

A call that exhausts its retries fails only the scenes in its batch; they are reported with the error.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    lit,
    sort_array,
    struct,
)

from scenecat.operators.orders import DOWNLOAD_KEY, filter_awaited_records
from scenecat.operators.ranking import number_rows
from scenecat.operators.skew import lookup, with_group_stats
from scenecat.session import materialize
from scenecat.sinks.http import M2M_API_URL
from scenecat.sources.order_replies import OPTIONS, REQUEST, RETRIEVE, OrderReplies
from scenecat.sources.services import ServiceClient

# Maximum number of scenes per API call.
SCENES_PER_CALL = 1_000

POLL_SECONDS = 30
MAX_FAILED_POLLS = 3

_TICKET_COLUMNS = (
    "order_id",
    "label",
    "poll",
    "download_id",
    "entity_id",
    "url",
    "seen_at",
)


class CallResults(NamedTuple):
    """The parsed ``replies`` and the per-call ``outcomes``, with ``order_id`` and ``error``."""

    replies: OrderReplies
    outcomes: DataFrame

    @property
    def failed_scenes(self) -> DataFrame:
        """The ``entity_id`` and ``error`` of each scene in a failed call."""
        failed = self.outcomes.where("error IS NOT NULL")
        return failed.selectExpr("explode(entity_ids) AS entity_id", "error")


def download_options(scenes: DataFrame, client: ServiceClient) -> CallResults:
    """Fetch the download options for each ``(dataset, entity_id)`` scene."""
    batches = _batches(scenes, ["dataset"], col("entity_id")).withColumn(
        "label", lit("")
    )
    return _call_endpoint(
        client, batches, OPTIONS, "dataset AS datasetName, items AS entityIds"
    )


def place_orders(items: DataFrame, client: ServiceClient) -> CallResults:
    """Order each distinct ``(label, entity_id, product_id)``."""
    product = expr("struct(entity_id AS entityId, product_id AS productId)")
    return _call_endpoint(
        client,
        _batches(items, ["label"], product),
        REQUEST,
        "label, items AS downloads",
    )


class LivePoller:
    """Polls the live service with one call per label, which returns all its ready downloads."""

    def __init__(self, order_replies: OrderReplies, client: ServiceClient):
        self.pause_seconds = POLL_SECONDS
        self.max_failures = MAX_FAILED_POLLS
        self._awaited = filter_awaited_records(order_replies.records).select(
            *DOWNLOAD_KEY
        )
        self._client = client

    def answer(self, due_orders: DataFrame) -> DataFrame:
        """Poll each due order once and return the resulting events."""
        labels = due_orders.select("label").distinct()
        call_no = self._client.next_edition()
        results = _call_endpoint(self._client, labels, RETRIEVE, "label", call_no)
        tickets = results.replies.tickets.drop("order_id")
        awaited_tickets = lookup(
            lookup(self._awaited, due_orders, ["order_id"]),
            tickets,
            ["label", "download_id"],
        )
        return _events(
            lookup(due_orders, results.outcomes.drop("order_id"), ["label"]),
            awaited_tickets,
        )


class RecordedPoller:
    """Replays each order's recorded polls in ``call_no`` order, with no delay between polls.

    Only events that can change an order's state are kept: its last poll, and tickets seen no later
    than the first ticket for their download. This keeps the event count low even for orders that
    were polled many times.
    """

    pause_seconds, max_failures = 0, math.inf

    def __init__(self, replies: OrderReplies):
        polls = number_rows(replies.polls, ["order_id"], ["call_no", "exchange_id"])
        polls = polls.withColumn("poll", expr("int(position + 1)"))
        tickets = replies.entries.where("kind = 'ticket'").withColumnRenamed(
            "replied_at", "seen_at"
        )
        awaited_tickets = lookup(
            tickets, filter_awaited_records(replies.records), DOWNLOAD_KEY, "left_semi"
        )
        awaited_tickets = materialize(
            lookup(
                awaited_tickets, polls.select("exchange_id", "poll"), ["exchange_id"]
            )
        )
        with_first_seen = with_group_stats(
            awaited_tickets, DOWNLOAD_KEY, first=F.min(struct("poll", "seen_at"))
        )
        events = _events(
            polls.where("poll = group_rows"),
            with_first_seen.where("seen_at <= first.seen_at"),
        )

        preceding_window = Window.partitionBy("order_id").orderBy("poll")
        preceding_window = preceding_window.rangeBetween(Window.unboundedPreceding, -1)
        requested_poll = coalesce(F.max("poll").over(preceding_window), lit(0)) + 1
        self._events = materialize(events.withColumn("asked_as", requested_poll))

    def answer(self, due_orders: DataFrame) -> DataFrame:
        """Return the events of each order's next poll that has new tickets or is its last poll."""
        requested = due_orders.selectExpr("order_id", "poll AS asked_as")
        # Semi-join first: an outer join would move its entire right side, even with few open orders.
        matching_events = lookup(
            self._events, requested, requested.columns, "left_semi"
        )
        joined = lookup(requested, matching_events, requested.columns, "left")
        return joined.fillna({"kind": "silence"}).withColumn(
            "poll", coalesce("poll", "asked_as")
        )


def _events(polls: DataFrame, tickets: DataFrame) -> DataFrame:
    polls = polls.selectExpr("order_id", "poll", "'answer' AS kind", "error")
    tickets = tickets.selectExpr(*_TICKET_COLUMNS, "'ticket' AS kind")
    return polls.unionByName(tickets, allowMissingColumns=True)


def _batches(df: DataFrame, keys: Sequence[str], item: Column) -> DataFrame:
    """Batch each group's distinct ``items`` and their ``entity_ids`` into size-limited arrays."""
    distinct_items = df.select(*keys, item.alias("item"), "entity_id").distinct()
    batch = expr(f"position DIV {SCENES_PER_CALL} AS batch")
    return (
        number_rows(distinct_items, keys, ["item"])
        .groupBy(*keys, batch)
        .agg(
            sort_array(collect_list("item")).alias("items"),
            collect_set("entity_id").alias("entity_ids"),
        )
    )


def _call_endpoint(
    client: ServiceClient,
    df: DataFrame,
    endpoint: str,
    payload_fields: str,
    call_no: int = 0,
) -> CallResults:
    payload = expr(f"to_json(struct({payload_fields}))")
    requests = df.withColumns(
        {"source_ref": lit(M2M_API_URL + endpoint), "payload": payload}
    )
    responses = client.call(requests.drop("items"), call_no).withColumnRenamed(
        "call_id", "order_id"
    )
    exchanges = responses.where("error IS NULL").selectExpr(
        *("order_id AS exchange_id", "order_id", "received_at AS replied_at"),
        *(
            f"'{endpoint}' AS endpoint",
            f"{call_no} AS call_no",
            "label",
            "http_status",
            "body",
        ),
    )
    outcomes = responses.select(*df.drop("items").columns, "order_id", "error")
    return CallResults(OrderReplies.read(exchanges), outcomes)
