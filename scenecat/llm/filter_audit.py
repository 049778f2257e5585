"""Audit how a set of document filters interact under every possible execution order.

Each document gets a bitmask with one bit set per failed filter. Mask counts are additive across
shards and days and determine the outcome of every order, so no order needs its own corpus scan.

The last filter rejects duplicate texts. A counting Bloom filter first excludes texts that are
definitely unique; only the rest are shuffled to find the smallest id for each full text.
"""

import json
import math
from collections.abc import Mapping
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    from_json,
    inline,
    length,
    lit,
    spark_partition_id,
    xxhash64,
)

from scenecat.functions.evaluation import ColumnOrName, as_column
from scenecat.llm.counting_bloom import CountingBloom
from scenecat.llm.documents import select_id_and_text
from scenecat.llm.words import Words, map_texts
from scenecat.operators.skew import lookup
from scenecat.session import materialize

# Seven filters already give 5,040 permutations.
MAX_FILTERS = 7


def quality_filters(
    min_words: int = 50,
    min_distinct_percent: int = 65,
    max_capital_percent: int = 5,
    symbol_pattern: str = "[#$%&*|]",
) -> dict[str, Column]:
    """Return the failure condition on ``text`` for each quality filter.

    A: too short. B: too repetitive. C: too many capital letters. D: contains disallowed symbols.
    """
    counts = map_texts(
        _count_words, "words bigint, distinct bigint, capitals bigint", "text"
    )
    return {
        "A": counts["words"] < min_words,
        "B": 100 * counts["distinct"] < min_distinct_percent * counts["words"],
        "C": 100 * counts["capitals"]
        > max_capital_percent * length("text").cast("bigint"),
        "D": col("text").rlike(symbol_pattern),
    }


def flag_documents(
    docs: DataFrame,
    filters: Mapping[str, Column],
    part: ColumnOrName = "source",
    counters_per_text: float = 16,
) -> DataFrame:
    """Return each row's ``doc_id``, ``part`` and ``mask`` (a bit per filter, then a duplicate bit).

    A row is a duplicate if a row with a smaller id, in any part, has the same text. Identical rows
    therefore do not flag each other, and a null id is neither flagged as a duplicate nor flags
    others. Null text or part is treated as empty, a null condition passes, texts are not truncated,
    and empty input gives an empty result. ``counters_per_text`` does not affect the result; at 16,
    about 1% of unique texts are shuffled as false positives.
    """
    docs = docs.withColumn("text", expr("coalesce(string(text), '')"))
    failure_bits = (
        lit(1 << bit) * _indicator(condition)
        for bit, condition in enumerate(filters.values())
    )
    flags = docs.select(
        col("doc_id").cast("bigint"),
        coalesce(as_column(part).cast("string"), lit("")).alias("part"),
        sum(failure_bits, lit(0)).alias("mask"),
        _fingerprint().alias("fingerprint"),
        spark_partition_id().alias("origin"),
    )
    flags = materialize(flags)
    min_ids = _min_ids_by_fingerprint(
        find_duplicate_candidates(docs, flags, counters_per_text)
    )
    is_duplicate = _indicator(~array_contains("first_ids", col("doc_id")))
    return lookup(flags, min_ids, ["fingerprint"], "left").select(
        "doc_id",
        "part",
        (col("mask") + (1 << len(filters)) * is_duplicate).alias("mask"),
    )


def find_duplicate_candidates(
    docs: DataFrame, flags: DataFrame, counters_per_text: float
) -> DataFrame:
    """Return the ids and texts that a counting Bloom filter cannot prove unique.

    The filter is built from the materialized ``flags``.
    """
    bloom = CountingBloom.of(flags, counters_per_text)
    return select_id_and_text(docs).where(bloom.may_repeat(_fingerprint()))


def count_masks(flags: DataFrame, labels: DataFrame) -> DataFrame:
    """Count all ``documents``, and those labelled ``good`` or ``toxic``, per ``part`` and ``mask``.

    A document is good if any ``labels`` row for its id has ``quality = 1``, and toxic if any has
    ``toxic = 1``.
    """
    doc_labels = (
        labels.where("quality = 1 OR toxic = 1")
        .groupBy("doc_id")
        .agg(
            bool_or(col("quality") == 1).alias("good"),
            bool_or(col("toxic") == 1).alias("toxic"),
        )
    )
    return (
        lookup(flags, doc_labels, ["doc_id"], "left")
        .groupBy("part", "mask")
        .agg(
            count("*").alias("documents"),
            count_if("good").alias("good"),
            count_if("toxic").alias("toxic"),
        )
    )


def audit_filter_orders(counts: DataFrame, filter_letters: str) -> DataFrame:
    """Return metrics per ``part``, ``filter_order`` and ``step``, given one letter per mask bit.

    ``counts`` may be a union of several ``count_masks`` results. Each metric counts documents:

    - ``kept``: remaining after the step.
    - ``removed``: removed by the step.
    - ``redundant``: failing the step's filter but already removed by an earlier step.
    - ``unique_fails``: failing only the step's filter.
    - ``good_lost``, ``toxic_lost``: removed by the step and labelled good or toxic, respectively.
    - ``shapley``: the filter's removals summed over all orders.
    """
    if not 0 < len(set(filter_letters)) == len(filter_letters) <= MAX_FILTERS:
        raise ValueError(
            f"name 1 to {MAX_FILTERS} filters, each by a letter of its own"
        )
    bit_by_letter = {letter: 1 << index for index, letter in enumerate(filter_letters)}
    steps = [
        {
            "filter_order": "".join(order),
            "step": index + 1,
            "own": bit_by_letter[letter],
            "earlier": sum(map(bit_by_letter.get, order[:index])),
        }
        for order in permutations(filter_letters)
        for index, letter in enumerate(order)
    ]
    steps_schema = (
        "array<struct<filter_order: string, step: int, own: int, earlier: int>>"
    )
    counts_by_step = counts.select(
        *("part", "mask", "documents", "good", "toxic"),
        inline(from_json(lit(json.dumps(steps)), steps_schema)),
    )

    fails_step = "mask & own != 0"
    reaches_step = "mask & earlier = 0"
    # Each filter that a document fails is the first to reject it in an equal share of the orders.
    shapley_share = (
        f"documents * ({math.factorial(len(filter_letters))} DIV bit_count(mask))"
    )
    metrics = {
        "kept": (f"{reaches_step} AND NOT {fails_step}", "documents"),
        "removed": (f"{reaches_step} AND {fails_step}", "documents"),
        "redundant": (f"{fails_step} AND NOT {reaches_step}", "documents"),
        "unique_fails": ("mask = own", "documents"),
        "good_lost": (f"{reaches_step} AND {fails_step}", "good"),
        "toxic_lost": (f"{reaches_step} AND {fails_step}", "toxic"),
        "shapley": (fails_step, shapley_share),
    }
    return counts_by_step.groupBy("part", "filter_order", "step").agg(
        *(
            expr(f"sum(if({condition}, {value}, 0L)) AS {name}")
            for name, (condition, value) in metrics.items()
        )
    )


def _min_ids_by_fingerprint(candidates: DataFrame) -> DataFrame:
    """Collect the smallest id per distinct text for each ``fingerprint`` shared by several rows."""
    text_groups = (
        candidates.where("doc_id IS NOT NULL")
        .groupBy("text")
        .agg(F.min("doc_id").alias("first_id"), count("*").alias("rows"))
    )
    fingerprint_groups = text_groups.groupBy(_fingerprint().alias("fingerprint")).agg(
        collect_set("first_id").alias("first_ids"), F.sum("rows").alias("rows")
    )
    return fingerprint_groups.where("rows > 1").drop("rows")


def _fingerprint() -> Column:
    return xxhash64("text")


def _indicator(condition: Column) -> Column:
    return condition.eqNullSafe(True).cast("int")


def _count_words(texts: pa.Array) -> pa.Array:
    words = Words.between_spaces(texts, keep_case=True)
    counts = [words.counts, words.distinct_counts(), words.byte_counts("A", "Z")]
    return pa.StructArray.from_arrays(counts, ["words", "distinct", "capitals"])
