"""Deduplicate streams whose keys may be heavily skewed."""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Emit one row per key, the first time that key is seen.

    Unlike an aggregation, streaming ``dropDuplicates`` has no map-side combine and would shuffle
    every copy of a hot key to one task. Each Arrow batch is therefore deduplicated locally first.
    """
    locally_deduplicated_df = df.mapInArrow(
        partial(_deduplicate_batches, key=list(key)), df.schema
    )
    return locally_deduplicated_df.dropDuplicates(list(key))


def _deduplicate_batches(
    batches: Iterable[pa.RecordBatch], key: list[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        indexed_keys = pa.table(batch.select(key)).append_column(
            "row", pa.arange(0, len(batch))
        )
        first_indices = indexed_keys.group_by(key, use_threads=False).aggregate(
            [("row", "min")]
        )
        yield batch.take(first_indices["row_min"].combine_chunks())
