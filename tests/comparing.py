"""Compare a job's output with the result of a reference SQL query."""

import json
import math
import re
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from scenecat.sources.tables import SCHEMAS

TOLERANCE = 1e-8


def _canonical_json(text: str) -> str:
    try:
        return json.dumps(json.loads(text, parse_int=float), sort_keys=True)
    except ValueError:
        return text


# Normalizers for columns whose values have several equivalent string representations.
_COLUMN_NORMALIZERS = {
    "footprint": _canonical_json,
    "json_value": _canonical_json,
    "wkt": lambda text: tuple(map(float, re.findall(r"-?\d[\d.eE+-]*", text))),
}


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a query in an in-memory DuckDB over the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            source = path / "*.parquet" if path.is_dir() else path
            if path.exists():
                connection.execute(f"CREATE VIEW {name} AS FROM '{source}'")
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``result`` has the query's columns, types and rows, ignoring row order."""
    assert_same_table(result.toArrow(), run_sql(data_dir, query))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables are equal; floating-point values may differ by ``TOLERANCE``."""
    assert _columns(actual) == _columns(expected)
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _is_close(got, wanted), f"{got} != {wanted}"


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, re.match(r"\w+", str(field.type))[0]) for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def normalize(name: str, value: object) -> object:
        return (
            _COLUMN_NORMALIZERS[name](value)
            if name in _COLUMN_NORMALIZERS and value is not None
            else value
        )

    def sort_key(row: tuple) -> list[str]:
        return [str(value) for value in row if not isinstance(value, float | tuple)]

    columns = (
        c.cast("int64") if pa.types.is_timestamp(c.type) else c for c in table.columns
    )
    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(
        (tuple(map(normalize, table.column_names, row)) for row in rows), key=sort_key
    )


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-12, abs_tol=TOLERANCE)
    return got == wanted
