"""Parse Landsat ordering service replies into options, records, tickets and quarantined rows."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    from_json,
    inline,
    lit,
    struct,
    transform,
    when,
)

from scenecat.functions import json
from scenecat.functions.evaluation import once
from scenecat.session import materialize
from scenecat.sources.responses import M2M_CLIENT_ERROR_STATUSES

# Endpoints for listing download options, placing an order and polling an order.
OPTIONS = "download-options"
REQUEST = "download-request"
RETRIEVE = "download-retrieve"

_EXCHANGE_COLUMNS = ("exchange_id", "order_id", "label", "replied_at")
_OPTION_COLUMNS = (
    "entity_id",
    "product_id",
    "available",
    "download_system",
    "filesize",
)

_COLLECTION_FIELDS = """newRecords map<string, string>, duplicateProducts map<string, string>,
    failed array<string>, preparingDownloads array<string>, availableDownloads array<string>,
    available array<string>"""
_ENTRY_FIELDS = """id string, entityId string, available string, downloadSystem string,
    filesize string, downloadId string, url string, errorMessage string"""


@dataclass(frozen=True)
class OrderReplies:
    """Parsed replies, with one row per exchange (null ``kind``) and one row per entry."""

    rows: DataFrame

    @classmethod
    def read(cls, exchanges: DataFrame) -> "OrderReplies":
        """Deduplicate ``order_exchanges`` rows by ``exchange_id`` and parse them."""
        parsed = _parse_exchanges(exchanges.dropDuplicates(["exchange_id"]))
        exploded = parsed.select(
            *_EXCHANGE_COLUMNS,
            *(
                "endpoint",
                "call_no",
                "http_status",
                "doc.errorCode",
                "doc.errorMessage",
            ),
            *("fault", "preparing"),
            inline(_build_entries()),
        )
        return cls(materialize(_parse_entries(exploded)))

    @property
    def entries(self) -> DataFrame:
        """The complete entries from valid replies; ``kind`` is option, record or ticket."""
        columns = (
            *_EXCHANGE_COLUMNS,
            "kind",
            *_OPTION_COLUMNS,
            "download_id",
            "status",
            "poll_no",
            "url",
        )
        return self.rows.where("kind IS NOT NULL AND reason IS NULL").select(*columns)

    @property
    def options(self) -> DataFrame:
        """The option entries as ``download_options`` rows."""
        return self.entries.where("kind = 'option'").select(*_OPTION_COLUMNS)

    @property
    def records(self) -> DataFrame:
        """The record entries as ``order_records`` rows, including failed records."""
        return self.entries.where("kind = 'record'").selectExpr(
            "order_id",
            "label",
            "replied_at AS ordered_at",
            "download_id",
            "entity_id",
            "status",
        )

    @property
    def tickets(self) -> DataFrame:
        """The ticket entries as ``download_tickets`` rows."""
        tickets = self.entries.where("kind = 'ticket'").withColumnRenamed(
            "replied_at", "seen_at"
        )
        return tickets.select(
            "order_id", "label", "poll_no", "seen_at", "download_id", "entity_id", "url"
        )

    @property
    def preparing_orders(self) -> DataFrame:
        """The ``order_id`` of each order that requires polling."""
        return (
            self.rows.where("preparing AND kind IS NULL").select("order_id").distinct()
        )

    @property
    def polls(self) -> DataFrame:
        """All polls, with ``error`` set where the reply is invalid."""
        polls = self.rows.where(col("kind").isNull() & (col("endpoint") == RETRIEVE))
        return polls.selectExpr("order_id", "call_no", "exchange_id", "reason AS error")

    @property
    def refusals(self) -> DataFrame:
        """The downloads rejected by the service, with their ``error_message``."""
        rejected = self.rows.where("status = 'failed' AND reason IS NULL")
        return rejected.select(
            "order_id", "label", "download_id", "entity_id", "error_message"
        )

    @property
    def quarantine(self) -> DataFrame:
        """Invalid replies, with the service's error message, and incomplete entries."""
        return self.rows.where("reason IS NOT NULL").select(
            *("exchange_id", "order_id", "endpoint", "kind", "reason", "http_status"),
            *("error_code", "error_message", "content"),
        )


def _parse_exchanges(exchanges: DataFrame) -> DataFrame:
    """Parse each reply into ``options`` or ``lists``, or set ``fault`` if it is invalid."""
    envelope_fields = "errorCode: string, errorMessage: string, data: string"
    error_reason = (
        when(col("doc").isNull(), "unreadable")
        .when(col("doc.errorCode").isNotNull(), "service_error")
        .when(col("http_status").isin(*M2M_CLIENT_ERROR_STATUSES), "http_error")
    )
    data = when(error_reason.isNull(), col("doc.data"))
    is_options = col("endpoint") == OPTIONS
    is_preparing = (
        f"endpoint = '{REQUEST}' AND array_size(lists.preparingDownloads) > 0"
    )
    return (
        exchanges.withColumn("doc", once(json.parse_object("body", envelope_fields)))
        .withColumn(
            "lists", once(from_json(when(~is_options, data), _COLLECTION_FIELDS))
        )
        .withColumns(
            {
                "fault": error_reason,
                "options": json.parse_array_elements(when(is_options, data)),
                "preparing": expr(f"({is_preparing}) IS TRUE"),
            }
        )
    )


def _build_entries() -> Column:
    """Build an array of ``(kind, status, content)`` structs for the exchange and its entries."""

    def tag_entries(
        condition: str, array_sql: str, kind: str | None, status: str | None = None
    ) -> Column:
        tags = (lit(tag).cast("string") for tag in (kind, status))
        contents = expr(f"coalesce(if({condition}, {array_sql}, NULL), array())")
        return transform(contents, lambda content: struct(*tags, content)).cast(
            "array<struct<kind: string, status: string, content: string>>"
        )

    def serialize_records(map_field: str) -> str:
        entry = "to_json(struct(pair.key AS downloadId, pair.value AS entityId))"
        return f"transform(map_entries(lists.{map_field}), pair -> {entry})"

    is_order_request = f"endpoint = '{REQUEST}'"
    return concat(
        tag_entries("true", "array(if(fault IS NULL, NULL, body))", None),
        tag_entries("true", "options", "option"),
        tag_entries(is_order_request, serialize_records("newRecords"), "record", "new"),
        tag_entries(
            is_order_request,
            serialize_records("duplicateProducts"),
            "record",
            "duplicate",
        ),
        tag_entries(is_order_request, "lists.failed", "record", "failed"),
        tag_entries(
            f"{is_order_request} AND NOT preparing",
            "lists.availableDownloads",
            "ticket",
        ),
        tag_entries(f"endpoint = '{RETRIEVE}'", "lists.available", "ticket"),
    )


def _parse_entries(entries: DataFrame) -> DataFrame:
    """Extract the fields for each entry's ``kind`` and add a quarantine ``reason`` if invalid."""

    def get_field(name: str, *kinds: str) -> Column:
        return when(col("kind").isin(*kinds), col("entry")[name])

    entry = from_json(when(col("kind").isNotNull(), col("content")), _ENTRY_FIELDS)
    parsed_columns = {
        "entity_id": col("entry.entityId"),
        "product_id": get_field("id", "option"),
        "available": json.cast_json_value(get_field("available", "option"), "boolean"),
        "download_system": get_field("downloadSystem", "option"),
        "filesize": json.parse_integer(get_field("filesize", "option")),
        "download_id": json.parse_integer(get_field("downloadId", "record", "ticket")),
        "poll_no": when(col("endpoint") == RETRIEVE, col("call_no")),
        "url": get_field("url", "ticket"),
        "error_code": col("errorCode"),
        "error_message": coalesce("entry.errorMessage", "errorMessage"),
    }
    reason = """CASE WHEN kind IS NULL THEN fault
        WHEN kind != 'ticket' AND entity_id IS NULL THEN 'missing_entity_id'
        WHEN kind = 'option' AND product_id IS NULL THEN 'missing_product_id'
        WHEN kind != 'option' AND download_id IS NULL THEN 'missing_download_id'
        WHEN kind = 'ticket' AND url IS NULL THEN 'missing_url' END"""
    return (
        entries.withColumn("entry", once(entry))
        .withColumns(parsed_columns)
        .withColumn("reason", expr(reason))
        .withColumn("content", expr("if(reason IS NULL, NULL, content)"))
        .drop("entry", "errorCode", "errorMessage", "fault")
    )
