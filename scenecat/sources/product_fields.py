"""Flatten the items in Sentinel catalog responses to one row per field, including unknown fields.

Items are parsed as variants, which preserve every field and its JSON type. Each step of the plan
explodes one more level of nested objects, while leaves pass through unchanged.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, to_json

from scenecat.functions.evaluation import let, once
from scenecat.missions import CDSE
from scenecat.session import materialize, repartition_across_cores
from scenecat.sources.responses import IngestResult, parse_responses

# Maximum nesting depth expected from the service. Deeper objects take additional passes.
LEVELS_PER_PASS = 3

_ITEM_COLUMNS = ("response_id", "item_no", "product_id")

# Maps the first character of a serialized JSON value to its type.
_JSON_TYPE_BY_FIRST_CHAR = {
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
    "[": "array",
    "{": "object",
}


def product_fields(responses: DataFrame) -> IngestResult:
    """Return one row per item and leaf, with its JSON Pointer ``field``, ``kind`` and value.

    Arrays and empty objects are leaves. The exception is an item's ``Attributes`` array, which is
    treated as an object mapping ``Name`` to ``Value``, keeping the first entry for duplicate names.
    Invalid responses and non-object elements are quarantined.
    """
    elements = materialize(_explode_elements(responses))
    product_id = _string_value_sql("try_variant_get(value, '$.Id', 'variant')")
    pending = elements.where("reason IS NULL").selectExpr(
        "response_id", "item_no", f"{product_id} AS product_id", "'' AS field", "value"
    )
    pending = _with_members(pending).where("members IS NOT NULL")
    leaves = []
    while not leaves or not pending.isEmpty():
        for _ in range(LEVELS_PER_PASS):
            pending = _explode_members(pending)
        flattened = materialize(pending)
        leaves.append(flattened.where("members IS NULL"))
        pending = flattened.where("members IS NOT NULL")
    quarantine = elements.where("reason IS NOT NULL").drop("value")
    return IngestResult(_cast_leaf_values(reduce(DataFrame.union, leaves)), quarantine)


def _explode_elements(responses: DataFrame) -> DataFrame:
    """Return each element's ``value``, or the quarantine ``reason`` for it or its response.

    Variants reject duplicate keys, so a body that contains one is parsed item by item and only
    the affected item is quarantined.
    """
    parsed = parse_responses(
        repartition_across_cores(responses.where(col("service") == CDSE), "response_id")
    )
    values = """if(items IS NULL, NULL, coalesce(
        try_variant_get(try_parse_json(body), '$.value', 'array<variant>'),
        transform(items, item -> try_parse_json(item))))"""
    elements = parsed.selectExpr("*", f"posexplode_outer({values}) AS (item_no, value)")
    return elements.where("item_no IS NOT NULL OR items IS NULL").selectExpr(
        "response_id",
        "item_no",
        "value",
        f"""CASE WHEN item_no IS NULL THEN outcome WHEN value IS NULL THEN 'unreadable_item'
            WHEN {_map_entries_sql("value")} IS NULL THEN 'not_an_object' END AS reason""",
        "if(reason IS NULL, NULL, if(item_no IS NULL, body, get(items, item_no))) AS content",
    )


def _with_members(fields: DataFrame) -> DataFrame:
    """Add each object's key-value pairs as ``members``, which is null for leaves."""
    name = _string_value_sql("try_variant_get(entry, '$.Name', 'variant')")
    value = "coalesce(try_variant_get(entry, '$.Value', 'variant'), parse_json('null'))"
    attributes = "if(field = '/Attributes', try_cast(value AS array<variant>), NULL)"
    pairs = f"transform({attributes}, entry -> struct({name} AS key, {value} AS value))"
    deduplicated = (
        "filter(named, (own, place) -> array_position(named.key, own.key) = place + 1)"
    )
    members = expr(
        f"coalesce({let('named', pairs, deduplicated)}, {_map_entries_sql('value')})"
    )
    return fields.withColumn("members", once(members)).selectExpr(
        *_ITEM_COLUMNS,
        "field",
        "if(members IS NULL, value, parse_json('{}')) AS value",
        "if(size(members) > 0, members, NULL) AS members",
    )


def _explode_members(fields: DataFrame) -> DataFrame:
    escaped_key = "replace(replace(member.key, '~', '~0'), '/', '~1')"
    children = fields.selectExpr("*", "explode_outer(members) AS member").selectExpr(
        *_ITEM_COLUMNS,
        f"concat_ws('/', field, {escaped_key}) AS field",
        "coalesce(member.value, value) AS value",
    )
    return _with_members(children)


def _cast_leaf_values(leaves: DataFrame) -> DataFrame:
    type_cases = " ".join(
        f"WHEN '{char}' THEN '{json_type}'"
        for char, json_type in _JSON_TYPE_BY_FIRST_CHAR.items()
    )
    serialized = leaves.withColumn("json_value", to_json("value"))
    return serialized.selectExpr(
        *("response_id", "item_no", "field", "product_id"),
        f"CASE left(json_value, 1) {type_cases} ELSE 'number' END AS kind",
        "if(kind IN ('string', 'boolean'), try_cast(value AS string), NULL) AS text_value",
        "if(kind = 'number', try_cast(json_value AS double), NULL) AS number_value",
        "json_value",
    )


def _map_entries_sql(variant: str) -> str:
    return f"map_entries(try_cast({variant} AS map<string, variant>))"


def _string_value_sql(variant: str) -> str:
    return f"if(schema_of_variant({variant}) = 'STRING', try_cast({variant} AS string), NULL)"
