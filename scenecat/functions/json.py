"""Strict JSON parsing: documents must be complete, and a bad value does not affect other fields.

A field declared as ``string`` accepts any JSON value, even one with duplicate keys: strings are
decoded and other values are returned as JSON text. The functions take column names.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, from_json, lit, substr, when

from scenecat.functions.evaluation import let

# Marks string values; no other JSON value can start with this prefix.
_STRING_PREFIX = "_"
_LITERAL_PATTERNS = {"boolean": r"^(true|false)\z", "bigint": r"^-?\d+\z"}


def parse_object_sql(
    text: str, fields: str, projection: Callable[[str], str] = str
) -> str:
    """Build SQL that parses exactly one JSON object matching the DDL ``fields``; otherwise null.

    ``from_json`` ignores trailing content and returns partial results for malformed input. Wrapping
    the text in an envelope detects both, because the parser then never reaches the trailing
    checksum (``seal``). The checksum is a hash of the text, so the input cannot forge it.

    ``projection`` maps the struct's SQL to the desired expression, to avoid copying the full struct.
    """
    envelope = f"""from_json(
        concat('{{"values":[', {text}, '],"seal":', xxhash64({text}), '}}'),
        'values array<struct<{fields}>>, seal bigint, damage string',
        map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
            'columnNameOfCorruptRecord', 'damage'))"""
    is_valid = f"""envelope.seal = xxhash64({text})
        AND envelope.damage IS NULL AND size(envelope.values) = 1"""
    return let(
        "envelope",
        envelope,
        f"if({is_valid}, {projection('envelope.values[0]')}, NULL)",
    )


def parse_object(text: str, fields: str) -> Column:
    """Parse exactly one JSON object into a struct of ``fields``; type mismatches become null.

    The fields may be strings, arrays of strings, and structs of these.
    """
    is_valid = f"{parse_object_sql(text, 'nothing: string')} IS NOT NULL"
    permissive_parse = f"if({is_valid}, from_json({text}, 'struct<{fields}>'), NULL)"
    return expr(f"coalesce({parse_object_sql(text, fields)}, {permissive_parse})")


def parse_values(text: str, keys: Iterable[str]) -> Column:
    """Like ``parse_object``, but with one encoded value per key.

    Decode the values with ``cast_json_value`` or ``parse_array_elements``.
    """
    prefixed_json = rf"""regexp_replace({text}, r'"((?:[^"\\]++|\\.)*+)"', '"{_STRING_PREFIX}$1"')"""
    fields = [f"{key}: string" for key in keys]
    parsed = parse_object_sql(
        "marked", ", ".join(_STRING_PREFIX + field for field in fields)
    )
    return expr(let("marked", prefixed_json, parsed)).cast(
        f"struct<{', '.join(fields)}>"
    )


def cast_json_value(value: Column, sql_type: str) -> Column:
    """Cast a JSON value to ``string``, ``boolean`` or ``bigint``; null if its JSON type differs."""
    if sql_type == "string":
        return when(value.startswith(_STRING_PREFIX), substr(value, lit(2)))
    return when(value.rlike(_LITERAL_PATTERNS[sql_type]), value).try_cast(sql_type)


def parse_array_elements(value: Column) -> Column:
    """Parse a JSON array into its elements; null if the value is not an array."""
    return from_json(value, "array<string>")


def number(text: Column) -> Column:
    """Parse a decimal number. A plain cast would also accept ``NaN``, ``Infinity`` and ``1d``."""
    is_decimal = text.rlike(r"^\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*\z")
    return when(is_decimal, text).try_cast("double")


def parse_integer(text: Column) -> Column:
    """Parse an integer, also accepting whole-number decimals such as ``12.0``."""
    whole_number = when(number(text) % 1 == 0, number(text))
    return coalesce(text.try_cast("bigint"), whole_number.try_cast("bigint"))
