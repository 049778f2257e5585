"""Runtime filters: predicates that let a scan drop rows that cannot match in a later join.

Building a filter runs a small job over the join keys. The result is a plain SQL predicate on
columns with the same names and types, evaluated in the scan's generated code. It references each
column several times, so wrap an expensive column in ``once``.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bitwise_not, col, expr, get, lit, xxhash64

from scenecat.functions.evaluation import once

# Up to this many keys are inlined as an IN list, which lets Parquet skip whole row groups.
MAX_IN_LIST_KEYS = 64

# Maximum Bloom filter size in 64-bit words. Beyond 16 million keys, the false positive rate rises.
MAX_FILTER_WORDS = 1 << 22

_KEYS_PER_WORD = 4
_NUM_HASHES = 5


def build_key_filter(keys: DataFrame) -> Column:
    """Build a predicate matching all non-null values of a one-column table; exact for few keys."""
    (key_col,) = keys.columns
    key_rows = keys.dropna().distinct().take(MAX_IN_LIST_KEYS + 1)
    if len(key_rows) > MAX_IN_LIST_KEYS:
        return build_bloom_filter(keys)
    return col(key_col).isin([value for (value,) in key_rows])


def split_by_keys(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match a row of ``keys`` and rows that definitely do not.

    Only the first DataFrame needs to be joined. Each of the two reads ``df`` separately.
    """
    key_hash = xxhash64(*keys.columns)
    may_match = build_bloom_filter(keys.select(key_hash.alias("_key")))
    hashed = df.withColumn("_key", once(key_hash))
    return hashed.where(may_match).drop("_key"), hashed.where(~may_match).drop("_key")


def build_bloom_filter(keys: DataFrame) -> Column:
    """Build a predicate matching every row of ``keys``, with a false positive rate of about 0.5%.

    All bits of a key are in one word, so a membership test is a single lookup. The executors build
    a sparse filter of the maximum size, which is then folded down to fit the number of keys.
    """
    key_hash = f"xxhash64({', '.join(keys.columns)})"
    shifts = range(32, 32 + 6 * _NUM_HASHES, 6)
    bit_exprs = (
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))" for shift in shifts
    )
    mask = f"({' | '.join(bit_exprs)})"

    keys_by_word = keys.groupBy(expr(f"int({key_hash} & {MAX_FILTER_WORDS - 1})"))
    word_indices, bits = (
        c.to_numpy()
        for c in keys_by_word.agg(expr(f"bit_or({mask})")).toArrow().columns
    )
    if not len(word_indices):
        return lit(False)
    required_words = int(np.bitwise_count(bits.view(np.uint64)).sum()) // (
        _NUM_HASHES * _KEYS_PER_WORD
    )
    words = np.zeros(min(1 << required_words.bit_length(), MAX_FILTER_WORDS), np.int64)
    np.bitwise_or.at(words, word_indices % len(words), bits)

    # A scalar subquery ships the words with the tasks and keeps them out of the printed query plan.
    table = pa.table({"bloom_words": pa.ListArray.from_arrays([0, len(words)], words)})
    words_subquery = keys.sparkSession.createDataFrame(table).scalar()
    word = get(words_subquery, expr(f"int({key_hash} & {len(words) - 1})"))
    return bitwise_not(word).bitwiseAND(expr(mask)) == 0
