"""Row numbering, top-k and exact percentiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnull,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from scenecat.functions.evaluation import ColumnOrName
from scenecat.session import materialize

_HEATS = 1 << 16


def number_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Add the zero-based ``position`` by ``order`` in each group, and its size as ``group_rows``.

    A plain window would sort each group in one task. Instead, the rows are range-partitioned and
    numbered per partition, and a group that spans partitions is offset by its earlier row counts.
    Empty ``keys`` number the whole table. ``order`` must be total for deterministic positions.
    Sampling the range bounds reads ``df`` an extra time, so materialize it if it is expensive.
    """
    group_key = struct(*keys) if keys else lit(0)
    # Range bounds are resampled on each evaluation, so materialize the partitions before counting.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order).withColumns(
            {"_group": group_key, "_range": spark_partition_id()}
        )
    )
    group_window = Window.partitionBy("_group")
    # Only a partition's first and last groups can span partitions, so each adds at most two rows.
    offsets = (
        partitioned.groupBy("_group", "_range")
        .agg(F.count("*").alias("_rows"))
        .withColumns(
            {
                "_before": F.sum("_rows").over(group_window.orderBy("_range"))
                - col("_rows"),
                "_total": F.sum("_rows").over(group_window),
            }
        )
        .where("_total > _rows")
    )
    local_window = Window.partitionBy("_range", "_group").orderBy(*order)
    unbounded_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return partitioned.join(broadcast(offsets), ["_range", "_group"], "left").select(
        *df.columns,
        (coalesce("_before", lit(0)) + F.row_number().over(local_window) - 1).alias(
            "position"
        ),
        coalesce("_total", F.count("*").over(unbounded_window)).alias("group_rows"),
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``count`` rows of each group, numbered from 1 in ``rank_col``.

    For counts up to 1,000, Spark limits each group before the shuffle, so skewed groups stay small.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= count)


def mark_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``is_first``, true for one row of each group, reading ``df`` only once.

    Each group is salted into buckets, and only the first row of each bucket is compared in a second
    pass, so no single task receives an entire skewed group.
    """
    is_first_in_bucket = (
        F.row_number().over(Window.partitionBy(*keys, "_heat").orderBy(*order)) == 1
    )
    return (
        df.withColumn("_heat", pmod(xxhash64(*order), lit(_HEATS)))
        .withColumn("_heat", when(~is_first_in_bucket, col("_heat")))
        .select(*df.columns, (isnull("_heat") & is_first_in_bucket).alias("is_first"))
    )


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return ``value_count`` and the nearest-rank percentiles of each group's non-null values.

    The other columns of ``df`` break ties, so that a very frequent value is spread across tasks.
    """
    values = df.select(*keys, value, xxhash64(*df.columns).alias("_tie"))
    ranked = number_rows(values.where(col(value).isNotNull()), keys, [value, "_tie"])
    percentile_exprs = (
        F.expr(
            f"max({value}) FILTER (WHERE position = (group_rows * {percentile} - 1) DIV 100)"
        )
        for percentile in percentiles.values()
    )
    return ranked.groupBy(*keys).agg(
        F.count("*").alias("value_count"),
        *(expr.alias(name) for expr, name in zip(percentile_exprs, percentiles)),
    )
