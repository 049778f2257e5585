"""Joins and group statistics that stay parallel when one key holds much of the data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegralType,
    StringType,
    StructType,
)

from scenecat.session import materialize

# Nothing is broadcast on purpose unless it was measured to be smaller than this.
MAX_BROADCAST_BYTES = 64 << 20

# In a shuffled many-to-many join, about this many partners meet one row within one task.
PARTNERS_PER_LANE = 256


def estimate_row_bytes(rows: DataFrame) -> Column:
    """A generous estimate of the memory that one row of ``rows`` takes."""
    sizes = [f"{16 + 8 * len(rows.columns)}L"]
    for field in rows.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            sizes.append(f"coalesce(8 + octet_length(`{field.name}`), 0)")
        elif isinstance(field.dataType, ArrayType | StructType):
            sizes.append(f"coalesce(16 + 4L * octet_length(string(`{field.name}`)), 0)")
    return expr(" + ".join(sizes))


def measure_bytes(rows: DataFrame) -> int:
    """Run a job that adds up ``row_bytes``."""
    return rows.agg(F.sum(estimate_row_bytes(rows))).first()[0] or 0


def broadcast_if_small(table: DataFrame, size: int | None = None) -> DataFrame:
    """Mark ``table`` for broadcast if its ``size``, measured unless given, is within the bound."""
    size = measure_bytes(table) if size is None else size
    return broadcast(table) if size <= MAX_BROADCAST_BYTES else table


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a ``table`` with one or a few rows per key.

    Adaptive execution splits a hot key over many tasks, but only if both sides come straight from
    a shuffle and no later step relies on that shuffle. A table just aggregated by ``keys`` would
    rule that out. Joining on the keys' hash as well gives the join shuffles of its own.
    """

    def digested(side: DataFrame) -> DataFrame:
        """Equal integers of different widths must hash alike."""
        whole = {
            field.name
            for field in side.schema
            if isinstance(field.dataType, IntegralType)
        }
        widened = (col(key).cast("bigint") if key in whole else key for key in keys)
        return side.withColumn("_digest", xxhash64(*widened))

    return digested(rows).join(digested(table), ["_digest", *keys], how).drop("_digest")


def with_group_stats(
    rows: DataFrame, keys: Sequence[str], **stats: Column
) -> DataFrame:
    """Add aggregates of each row's group, as a window would, without gathering the group.

    ``keys`` must not be null. ``rows`` is read twice, so materialize it if it is costly.
    """
    totals = rows.groupBy(*keys).agg(
        *(stat.alias(name) for name, stat in stats.items())
    )
    return lookup(rows, totals, keys)


def split_skewed_groups(
    rows: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Separate the groups that one task can safely hold from those with over ``max_rows`` rows.

    The second part carries its group's size as ``group_rows``; it is None if no group is crowded.
    """
    sizes = rows.groupBy(*keys).agg(count("*").alias("group_rows"))
    crowded = sizes.where(col("group_rows") > max_rows)
    size = measure_bytes(crowded)
    if size == 0:
        return rows, None
    crowded = broadcast_if_small(materialize(crowded), size)
    return lookup(rows, crowded, keys, "left_anti"), lookup(rows, crowded, keys)


def many_to_many_join(
    rows: DataFrame,
    partners: DataFrame,
    keys: Sequence[str],
    partner_bytes: int | None = None,
) -> DataFrame:
    """Inner join in which one key may have many ``rows`` and many ``partners``.

    Partners that are measured to be small are broadcast, and ``rows`` is not shuffled at all.
    Otherwise the partners of a busy key are dealt into lanes and its rows visit each lane. The
    work of a task is then proportional to its bytes, which adaptive execution evens out.
    """
    if partner_bytes is None:
        partner_bytes = measure_bytes(partners)
    if partner_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(partners), list(keys))

    lanes = partners.groupBy(*keys).agg(
        ceil(count("*") / PARTNERS_PER_LANE).alias("_lanes")
    )
    busy = materialize(lanes.where("_lanes > 1"))
    busy = broadcast_if_small(busy)
    lane_count = coalesce("_lanes", lit(1))

    def in_lanes(side: DataFrame, lane: Column) -> DataFrame:
        return lookup(side, busy, keys, "left").withColumn("_lane", lane).drop("_lanes")

    visiting = in_lanes(rows, explode(sequence(lit(0), lane_count - 1)))
    dealt = in_lanes(partners, pmod(xxhash64(*partners.columns), lane_count))
    return visiting.join(dealt.hint("merge"), [*keys, "_lane"]).drop("_lane")
