"""Parse stored search responses from both services into typed catalog rows and a quarantine."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    first,
    from_json,
    get,
    lit,
    size,
    transform,
    when,
)

from scenecat.functions import geometry, json
from scenecat.functions.dates import parse_date_prefix, parse_iso_timestamp
from scenecat.functions.evaluation import once
from scenecat.missions import CDSE, M2M, RESULT_CAPS
from scenecat.session import materialize

# HTTP statuses that mean the Landsat service rejected a search, regardless of the response body.
M2M_CLIENT_ERROR_STATUSES = (400, 401, 404)

# Sort key for items across all responses: later items supersede earlier ones.
ARRIVAL_ORDER = ("received_at", "response_id", "item_no")

# Items stay JSON strings until they are exploded, so a malformed item does not affect the others.
_BODY_FIELDS = """value: array<string>, data: struct<results: array<string>, nextRecord: string>,
    `@odata.nextLink`: string, errorCode: string, errorMessage: string"""
_PRODUCT_FIELDS = """Id string, Name string, Collection struct<Name: string>,
    ContentDate struct<Start: string>, PublicationDate string, ModificationDate string,
    ContentLength string, GeoFootprint string, Attributes array<string>"""
_ATTRIBUTE_FIELDS = "Name string, Value string"
_SCENE_FIELDS = """displayId string, entityId string, cloudCover string,
    temporalCoverage struct<startDate: string>, spatialBounds string"""


class IngestResult(NamedTuple):
    """Valid typed rows with their ``ARRIVAL_ORDER`` columns, and the quarantined records."""

    rows: DataFrame
    quarantine: DataFrame


def parse_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses by ID and parse each into an ``outcome`` and its usable ``items``.

    The outcome is ``unreadable``, ``service_error``, ``http_error``, ``no_items_field``,
    ``capped`` (the result limit was reached, so more items may exist) or ``ok``.
    """
    column_names = ("service", "target", "received_at", "http_status", "body")
    deduplicated_df = (
        responses.where(col("service").isin(CDSE, M2M))
        .groupBy("response_id")
        .agg(
            count("*").alias("deliveries"),
            *(first(name).alias(name) for name in column_names),
        )
    )
    return parse_bodies(deduplicated_df)


def parse_bodies(responses: DataFrame) -> DataFrame:
    """Parse already deduplicated responses row by row; see ``parse_responses``."""
    is_m2m = col("service") == M2M
    parsed_df = responses.withColumn(
        "doc", once(json.parse_object("body", _BODY_FIELDS))
    ).withColumns(
        {
            "items": when(is_m2m, col("doc.data.results")).otherwise(col("doc.value")),
            "announces_more": when(is_m2m, col("doc.data.nextRecord"))
            .otherwise(col("doc.`@odata.nextLink`"))
            .isNotNull(),
            "error_code": when(is_m2m, col("doc.errorCode")),
            "error_message": when(is_m2m, col("doc.errorMessage")),
        }
    )
    result_cap = when(is_m2m, RESULT_CAPS[M2M]).otherwise(RESULT_CAPS[CDSE])
    outcome = (
        when(col("doc").isNull(), "unreadable")
        .when(col("error_code").isNotNull(), "service_error")
        .when(
            is_m2m & col("http_status").isin(*M2M_CLIENT_ERROR_STATUSES), "http_error"
        )
        .when(col("items").isNull(), "no_items_field")
        .when(size("items") >= result_cap, "capped")
        .otherwise("ok")
    )
    usable_items = expr("if(outcome IN ('ok', 'capped'), items, NULL)")
    return (
        parsed_df.withColumn("outcome", outcome)
        .withColumn("items", usable_items)
        .drop("doc")
    )


def audit_responses(responses: DataFrame) -> DataFrame:
    """Return the outcome, item count, error code and delivery count of each response."""
    return parse_responses(responses).selectExpr(
        "response_id",
        "service",
        "outcome",
        "array_size(items) AS item_count",
        "error_code",
        "deliveries",
    )


def ingest_products(
    responses: DataFrame, as_sent: bool = False, brief: bool = False
) -> IngestResult:
    """Extract products from Sentinel catalog responses, using the catalog's column names.

    With ``as_sent``, every item with an ID and a name is accepted and its raw JSON is kept in
    ``item``. A missing collection then defaults to the one that was searched. If ``brief`` is also
    set, only the ID, name and footprint are extracted as columns; the rest stays in ``item``.
    """
    searched_collection = expr(
        "if(target LIKE 'S2%', 'SENTINEL-2', if(target LIKE 'SY%', 'SENTINEL-3', target))"
    )
    collection = coalesce(
        _item_field("Collection.Name"), when(lit(as_sent), searched_collection)
    )

    def get_attribute(name: str) -> Column:
        return get(F.filter("attributes", lambda entry: entry["Name"] == name), 0)[
            "Value"
        ]

    columns = [_item_field("Id").alias("product_id"), _item_field("Name").alias("name")]
    detail_columns = [
        collection.alias("collection"),
        get_attribute("productType").alias("product_type"),
        get_attribute("tileId").alias("tile_id"),
        json.number(get_attribute("cloudCover")).alias("cloud_cover"),
        parse_iso_timestamp(_item_field("ContentDate.Start")).alias("sensing_time"),
        parse_iso_timestamp(_item_field("PublicationDate")).alias("published_at"),
        parse_iso_timestamp(_item_field("ModificationDate")).alias("modified_at"),
        json.parse_integer(_item_field("ContentLength")).alias("content_length"),
    ]
    required = ["product_id", "name"]
    required += [] if as_sent else ["collection", "sensing_time", "modified_at"]
    attributes = transform(
        "item.Attributes", lambda text: from_json(text, _ATTRIBUTE_FIELDS)
    )
    items = _explode_items(responses, CDSE, _PRODUCT_FIELDS)
    if not (as_sent and brief):
        items = items.withColumn("attributes", once(attributes))
        columns += detail_columns
    return _validate_items(
        items,
        [*columns, _item_field("GeoFootprint").alias("footprint")],
        required,
        as_sent,
    )


def ingest_scenes(
    responses: DataFrame, as_sent: bool = False, brief: bool = False
) -> IngestResult:
    """Extract scenes from successful Landsat responses; see ``ingest_products`` for the options."""
    columns = [
        _item_field("displayId").alias("display_id"),
        _item_field("entityId").alias("entity_id"),
        col("target").alias("dataset"),
    ]
    detail_columns = [
        parse_date_prefix(_item_field("temporalCoverage.startDate")).alias("acquired"),
        json.number(_item_field("cloudCover")).alias("cloud_cover"),
        geometry.parse_bbox_columns("item.spatialBounds"),
    ]
    columns += [] if as_sent and brief else detail_columns
    required = ["display_id", "entity_id"] + ([] if as_sent else ["acquired"])
    return _validate_items(
        _explode_items(responses, M2M, _SCENE_FIELDS), columns, required, as_sent
    )


def _explode_items(responses: DataFrame, service: str, item_schema: str) -> DataFrame:
    """Return one row per ``item``. An unusable response yields one row with a null ``item_no``."""
    parsed_df = parse_responses(responses.where(col("service") == service))
    parsed_df = parsed_df.withColumn(
        "body", once(expr("if(items IS NULL, body, NULL)"))
    )
    items = parsed_df.selectExpr("*", "posexplode_outer(items) AS (item_no, item_text)")
    items = items.where("item_no IS NOT NULL OR outcome NOT IN ('ok', 'capped')")
    return items.withColumn("item", once(from_json("item_text", item_schema)))


def _validate_items(
    items: DataFrame, columns: list[Column], required: list[str], as_sent: bool
) -> IngestResult:
    null_checks = " ".join(
        f"WHEN {name} IS NULL THEN 'missing_{name}'" for name in required
    )
    typed_df = items.select("*", *columns)
    value_columns = typed_df.columns[len(items.columns) :]
    if as_sent:
        typed_df = typed_df.withColumn("item", col("item_text"))
        value_columns = [*value_columns, "item"]
    error_columns = ("reason", "error_code", "error_message", "content")
    validated_df = typed_df.selectExpr(
        "*",
        f"CASE WHEN item_no IS NULL THEN outcome {null_checks} END AS reason",
        "if(reason IS NULL, NULL, if(item_no IS NULL, body, item_text)) AS content",
    )
    validated_df = materialize(
        validated_df.select(*ARRIVAL_ORDER, *value_columns, *error_columns)
    )
    return IngestResult(
        validated_df.where("reason IS NULL").select(*ARRIVAL_ORDER, *value_columns),
        validated_df.where("reason IS NOT NULL").select(
            "response_id", "item_no", *error_columns
        ),
    )


def _item_field(path: str) -> Column:
    return col(f"item.{path}")
