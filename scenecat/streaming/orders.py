"""Track placed Landsat orders using keyed streaming state, with one timer per order.

The stateful processor reads *events* from an inbox directory: awaited downloads and poll responses.
It emits each new ticket, and a signal when an order's next poll is due or the order has finished.
It makes no external calls, so failed tasks are safe to retry. The sink delivers the tickets, runs
the due polls and appends their responses to the inbox. Live and replayed runs differ only in the
``Poller`` they use.
"""

import math
import time
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import groupby
from operator import attrgetter
from threading import Event
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit, unix_micros
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues
from pyspark.sql.types import StructType

from scenecat.operators.orders import get_outstanding_downloads
from scenecat.session import state_session
from scenecat.sinks.store import Workspace
from scenecat.sources.order_replies import OrderReplies

# Each state partition costs a commit per batch, and its task reports a metric for every other
# partition to the driver. The partition count therefore scales with orders, up to one per core.
ORDERS_PER_PARTITION = 128

# Schema shared by events and signals. ``poll`` numbers an order's polls from 1; placement is poll 0.
_EVENT_FIELDS = {
    "order_id": "bigint",
    "label": "string",
    "poll": "int",
    "kind": "string",
    "download_id": "bigint",
    "entity_id": "string",
    "url": "string",
    "seen_micros": "bigint",
    "error": "string",
}
_EVENT_SCHEMA = ", ".join(map(" ".join, _EVENT_FIELDS.items()))
_STATE_SCHEMA = """label string, polls int, failures int, awaited array<bigint>,
    ticketed array<bigint>, seen_micros array<bigint>"""
_TERMINAL_STATUSES = ("complete", "given_up")

# Number of micro-batch triggers, and therefore timer checks, per poll interval.
_TICKS_PER_POLL_INTERVAL = 3


class Poller(Protocol):
    """Interface for polling the status of orders."""

    # The delay before each poll, and the consecutive failure count at which an order is abandoned.
    pause_seconds: float
    max_failures: float

    def answer(self, due_polls: DataFrame) -> DataFrame:
        """Return the poll events for each row of ``order_id``, ``label`` and ``poll``.

        An event's ``kind`` is ``answer`` (with an ``error`` if the request failed), ``ticket`` for
        each listed download of the order, or ``silence`` if the poll will never take place.
        Implementations may skip polls known to have no new data by returning a later poll.
        """


class OrderTrackingResult(NamedTuple):
    """The delivered tickets, and each polled order's ``polls``, ``status`` and ``error``."""

    tickets: DataFrame
    orders: DataFrame


def track_orders(
    placed_orders: OrderReplies,
    poller: Poller,
    on_tickets: Callable[[DataFrame], None],
    workspace: Workspace,
) -> OrderTrackingResult:
    """Pass tickets to ``on_tickets`` as they arrive, until every order is complete or abandoned.

    There is no timeout. A failing order backs off and is abandoned without affecting the others.
    Each call starts from fresh state, so ``on_tickets`` must tolerate tickets from an earlier run.
    """
    spark, run_dir = workspace.spark, workspace.path(f"order_state/{uuid.uuid4().hex}")
    inbox, outbox = f"{run_dir}/inbox", f"{run_dir}/signals"
    immediate_tickets_df = placed_orders.tickets.where("poll_no IS NULL")
    on_tickets(immediate_tickets_df)

    awaited_df = get_outstanding_downloads(
        placed_orders.records, placed_orders.tickets, placed_orders.preparing_orders
    )
    _append_events(
        awaited_df.withColumns({"poll": lit(0), "kind": lit("awaited")}), inbox
    )
    open_order_count = (
        spark.read.schema(_EVENT_SCHEMA)
        .parquet(inbox)
        .select("order_id")
        .distinct()
        .count()
    )
    if not open_order_count:
        return OrderTrackingResult(
            immediate_tickets_df,
            _select_terminal_statuses(
                spark.createDataFrame([], _EVENT_SCHEMA).limit(0)
            ),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> bool:
        nonlocal open_order_count
        batch_df.write.parquet(f"{outbox}/{batch_id}")
        signals_df = spark.read.schema(_EVENT_SCHEMA).parquet(f"{outbox}/{batch_id}")
        counts_by_kind = dict(signals_df.groupBy("kind").count().collect())
        if "ticket" in counts_by_kind:
            on_tickets(_select_tickets(signals_df))
        if "due" in counts_by_kind:
            due_polls_df = signals_df.where("kind = 'due'").select(
                "order_id", "label", "poll"
            )
            _append_events(poller.answer(due_polls_df), inbox)
        open_order_count -= sum(
            counts_by_kind.get(status, 0) for status in _TERMINAL_STATUSES
        )
        return not open_order_count

    num_partitions = math.ceil(open_order_count / ORDERS_PER_PARTITION)
    session = state_session(
        spark, min(num_partitions, spark.sparkContext.defaultParallelism)
    )
    events_by_order = (
        session.readStream.schema(_EVENT_SCHEMA).parquet(inbox).groupBy("order_id")
    )
    tracker = OrderTracker(poller.pause_seconds, poller.max_failures)
    stream = events_by_order.transformWithState(
        tracker, _EVENT_SCHEMA, "append", "ProcessingTime"
    )
    _run_until(
        process_batch,
        stream,
        f"{run_dir}/progress",
        poller.pause_seconds / _TICKS_PER_POLL_INTERVAL,
    )
    signals_df = spark.read.schema(_EVENT_SCHEMA).parquet(
        outbox, recursiveFileLookup=True
    )
    return OrderTrackingResult(
        immediate_tickets_df.unionByName(_select_tickets(signals_df)),
        _select_terminal_statuses(signals_df),
    )


@dataclass
class _OrderState:
    """Per-order state. ``seen`` maps each download ID to the timestamp of its earliest ticket."""

    label: str | None = None
    polls: int = -1
    failures: int = 0
    awaited: set[int] = field(default_factory=set)
    seen: dict[int, int] = field(default_factory=dict)


class OrderTracker(StatefulProcessor):
    """Per-order stateful processor. State size is bounded by the service's order response."""

    def __init__(self, pause_seconds: float, max_failures: float):
        self._pause_seconds = pause_seconds
        self._max_failures = max_failures

    def init(self, handle: StatefulProcessorHandle) -> None:
        """Initialize the value state."""
        self._handle = handle
        self._state = handle.getValueState("order", _STATE_SCHEMA)

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        """Process each new poll once, in order, then finish the order or register its timer."""
        order = self._load()
        terminal_status = None
        error = None
        new_events = sorted(
            (row for row in rows if row.poll > order.polls), key=attrgetter("poll")
        )
        for poll, events in groupby(new_events, attrgetter("poll")):
            for event in events:
                if event.kind == "silence":
                    terminal_status = "given_up"
                    continue
                order.polls = poll
                if event.kind == "awaited":
                    order.label = event.label
                    order.awaited.add(event.download_id)
                elif event.kind == "answer":
                    error, order.failures = event.error, (
                        order.failures + 1 if event.error else 0
                    )
                elif event.seen_micros <= order.seen.get(event.download_id, math.inf):
                    order.seen[event.download_id] = event.seen_micros
                    order.awaited.discard(event.download_id)
                    yield event
            if not order.awaited or order.failures >= self._max_failures:
                terminal_status = "given_up" if order.awaited else "complete"
            if terminal_status:
                self._state.clear()
                yield _build_signal(
                    key, order, terminal_status, poll=order.polls, error=error
                )
                return
        if new_events:
            self._save(order)
            backoff_ms = round(1_000 * self._pause_seconds) << order.failures
            self._handle.registerTimer(
                timerValues.getCurrentProcessingTimeInMs() + backoff_ms
            )

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[Row]:
        """Emit a ``due`` signal to request the next poll."""
        order = self._load()
        yield _build_signal(key, order, "due", poll=order.polls + 1)

    def _load(self) -> _OrderState:
        if (stored_state := self._state.get()) is None:
            return _OrderState()
        label, polls, failures, awaited_ids, ticketed_ids, seen_micros = stored_state
        return _OrderState(
            label,
            polls,
            failures,
            set(awaited_ids),
            dict(zip(ticketed_ids, seen_micros)),
        )

    def _save(self, order: _OrderState) -> None:
        array_fields = map(list, (order.awaited, order.seen, order.seen.values()))
        self._state.update((order.label, order.polls, order.failures, *array_fields))


def _build_signal(
    key: tuple, order: _OrderState, kind: str, **extra_fields: object
) -> Row:
    fields = {"order_id": key[0], "label": order.label, "kind": kind, **extra_fields}
    return Row(**dict.fromkeys(_EVENT_FIELDS) | fields)


def _append_events(events: DataFrame, inbox: str) -> None:
    if "seen_at" in events.columns:
        events = events.withColumn("seen_micros", unix_micros("seen_at"))
    events.to(StructType.fromDDL(_EVENT_SCHEMA)).write.parquet(inbox, mode="append")


def _select_tickets(signals: DataFrame) -> DataFrame:
    return signals.where("kind = 'ticket'").selectExpr(
        *(
            "order_id",
            "label",
            "poll AS poll_no",
            "timestamp_micros(seen_micros) AS seen_at",
        ),
        *("download_id", "entity_id", "url"),
    )


def _select_terminal_statuses(signals: DataFrame) -> DataFrame:
    terminal_df = signals.where(col("kind").isin(*_TERMINAL_STATUSES))
    return terminal_df.selectExpr(
        "order_id", "bigint(poll) AS polls", "kind AS status", "error"
    )


def _run_until(
    process_batch: Callable[[DataFrame, int], bool],
    stream: DataFrame,
    checkpoint_dir: str,
    seconds: float,
) -> None:
    """Trigger ``process_batch`` every ``seconds``; once it returns true, run no further batch."""
    finished = Event()

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        if process_batch(batch_df, batch_id):
            finished.set()
            while query.isActive:
                time.sleep(0.01)

    writer = stream.writeStream.foreachBatch(handle_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    query = writer.trigger(
        processingTime=f"{round(1_000 * seconds)} milliseconds"
    ).start()
    try:
        while not finished.is_set():
            if query.awaitTermination(0.05):
                raise RuntimeError(
                    "the stream was stopped while orders were still open"
                )
    finally:
        query.stop()
