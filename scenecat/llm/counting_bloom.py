"""A distributed counting Bloom filter that identifies unique rows without shuffling them.

Counters saturate at two and are grouped in blocks of 64, stored as the bitmasks ``once`` and
``twice``. A fingerprint increments a few counters in one block. Each partition builds a sketch of
its rows, the sketches are merged by block range, and each partition reads back its singleton
counters (those with a total of one). A row with a singleton counter has no duplicates. No task
needs to hold the whole filter, so it can be any size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from scenecat import files
from scenecat.llm.arrays import mix64
from scenecat.sinks.store import Workspace

BLOCKS_PER_OWNER = 1 << 18
PARTITIONS_PER_FOLDER = 64

_NUM_PROBES = 4
_SKETCH_SCHEMA = "origin int, block bigint, once bigint, twice bigint"
_RESPONSE_SCHEMA = "origin int, block bigint, single bigint"
_RESPONSE_GROUP_BYTES = 2 << 20


@dataclass(frozen=True)
class CountingBloom:
    """A filter of ``blocks`` blocks whose singleton counters are stored in a shared ``folder``."""

    blocks: int
    folder: str

    @classmethod
    def of(cls, df: DataFrame, counters_per_row: float = 16) -> "CountingBloom":
        """Build a filter from the ``fingerprint`` column of materialized rows.

        The ``origin`` column must hold the id of the partition that scans each row.
        """
        num_blocks = max(1, math.ceil(df.count() * counters_per_row / 64))
        bloom = cls(num_blocks, Workspace(df.sparkSession).path("single_counters"))
        sketches_df = df.select("origin", "fingerprint").mapInArrow(
            bloom._sketch, _SKETCH_SCHEMA
        )
        sharded_df = sketches_df.withColumn(
            "owner", expr(f"block DIV {BLOCKS_PER_OWNER}")
        )
        singletons_df = sharded_df.groupBy("owner").applyInArrow(
            _find_singleton_counters, _RESPONSE_SCHEMA
        )
        singletons_df = singletons_df.withColumn(
            "box", expr(f"origin DIV {PARTITIONS_PER_FOLDER}")
        )
        writer = (
            singletons_df.repartition("box").sortWithinPartitions("box", "origin").write
        )
        writer.option("parquet.block.size", _RESPONSE_GROUP_BYTES).parquet(
            bloom.folder, partitionBy="box"
        )
        return bloom

    def may_repeat(self, fingerprint: Column) -> Column:
        """Flag possible duplicates on a second scan of the counted rows; false means unique.

        If Spark partitions the rows differently on this scan, there are more false positives but
        still no false negatives.
        """

        def probe_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            known_blocks, singleton_masks = self._answers(
                TaskContext.get().partitionId()
            )
            for fingerprints in batches:
                block, masks = self._locate(fingerprints)
                idx = known_blocks.searchsorted(block)
                yield pa.array(
                    (known_blocks[idx] != block) | (singleton_masks[idx] & masks == 0)
                )

        return arrow_udf(probe_batches, "boolean").asNondeterministic()(fingerprint)

    def _locate(self, fingerprints: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the block index and counter bitmask of each fingerprint."""
        hashes = fingerprints.to_numpy().view(np.uint64)
        bit_positions = (
            mix64(hashes) >> (6 * np.arange(_NUM_PROBES, dtype=np.uint64)[:, None]) & 63
        )
        masks = np.bitwise_or.reduce(np.uint64(1) << bit_positions)
        return (hashes % self.blocks).view(np.int64), masks.view(np.int64)

    def _sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            origins = batch["origin"].to_numpy()
            for origin in np.unique(origins):
                block, masks = self._locate(
                    batch["fingerprint"].filter(origins == origin)
                )
                block, once, twice = merge_counters(block, masks, np.zeros_like(masks))
                sketch = [np.full(len(block), origin), block, once, twice]
                yield pa.record_batch(
                    sketch, names=["origin", "block", "once", "twice"]
                )

    def _answers(self, origin: int) -> tuple[np.ndarray, np.ndarray]:
        """Load a partition's sorted blocks and singleton masks, ending in an empty sentinel block."""
        block = np.array([self.blocks])
        singleton_masks = np.array([0])
        location = f"{self.folder}/box={origin // PARTITIONS_PER_FOLDER}"
        if files.exists(location):
            filesystem, path = files.resolve_filesystem(location)
            origin_filter = [("origin", "=", origin)]
            singletons = pq.read_table(
                path, filesystem=filesystem, filters=origin_filter, partitioning=None
            )
            block = np.append(block, singletons["block"].to_numpy())
            singleton_masks = np.append(
                singleton_masks, singletons["single"].to_numpy()
            )
        return merge_counters(block, singleton_masks, np.zeros_like(singleton_masks))[
            :2
        ]


def merge_counters(
    block: np.ndarray, once: np.ndarray, twice: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct blocks, each with the saturating sum of its counters."""
    order = np.argsort(block)
    block = block[order]
    once = once[order]
    twice = twice[order]
    stride = 1
    while (same_block := block[stride:] == block[:-stride]).any():
        prev_once = once[:-stride] * same_block
        prev_twice = twice[:-stride] * same_block
        twice[stride:] |= prev_twice | (prev_once & once[stride:])
        once[stride:] |= prev_once
        stride *= 2
    is_last = np.append(block[1:] != block[:-1], True)
    return block[is_last], once[is_last], twice[is_last]


def _find_singleton_counters(sketches: pa.Table) -> pa.Table:
    block, once, twice = (
        sketches[name].to_numpy() for name in ("block", "once", "twice")
    )
    merged_blocks, _, merged_twice = merge_counters(block, once, twice)
    singleton_masks = once & ~merged_twice[merged_blocks.searchsorted(block)]
    singletons = pa.table(
        {"origin": sketches["origin"], "block": block, "single": singleton_masks}
    )
    return singletons.filter(singleton_masks != 0)
