"""Helpers that keep a costly expression from being evaluated more often than it is written."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """The column itself, or the column of that name."""
    return col(value) if isinstance(value, str) else value


def let(name: str, value: str, body: str) -> str:
    """SQL for ``body``, in which ``name`` stands for ``value`` and is computed only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def once(value: Column) -> Column:
    """``value`` as a one-row generator, so that later filters read it and do not recompute it."""
    return explode(array(value))


def apply_deferred_filter(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter on a costly condition, keeping it behind the cheap joins and filters of ``rows``."""
    return rows.withColumn("_passes", once(condition)).where("_passes").drop("_passes")
