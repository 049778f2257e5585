"""Distributed language model weights that scale with the corpus and are loaded block by block.

The weight table is hash-partitioned into fixed-size blocks in the shared directory. All features
of a word are in one block, determined by the preceding token. Each task therefore groups its tokens
by block and processes them with one block in memory at a time. It emits sparse deltas for only the
weights it changed, and each block is then updated by a separate task.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scenecat.llm.arrays import compress_ints, decompress_ints
from scenecat.llm.maxent import BLOCK_WEIGHTS, MaxEnt, build_histories
from scenecat.llm.shards import Shards
from scenecat.llm.word_classes import Priors

DELTA_SCHEMA = "block bigint, cells binary, steps binary"

# The weight count is this factor times the square root of the training token count.
_WEIGHTS_PER_ROOT = 2_048

# Deltas are quantized to multiples of this step, so their sum is independent of shard order.
_QUANTIZATION_STEP = 1 / 16

# The multiplier of Knuth's 32-bit hash.
_HASH_MULTIPLIER = np.uint32(2_654_435_761)


@dataclass(frozen=True)
class WeightBlocks:
    """Unigram ``priors`` and ``count`` weight blocks, which are all zero until ``stored`` is set."""

    priors: Priors
    count: int
    stored: Shards | None = None

    @classmethod
    def untrained(cls, priors: Priors, tokens: int) -> "WeightBlocks":
        """Create zero-initialized weights sized for the given number of training tokens."""
        num_weights = _WEIGHTS_PER_ROOT * math.isqrt(tokens)
        return cls(priors, max(1, math.ceil(num_weights / BLOCK_WEIGHTS)))

    def block(self, block_id: int) -> MaxEnt:
        """Load one weight block as a ``MaxEnt`` model."""
        if self.stored is None:
            return MaxEnt(self.priors, np.zeros(BLOCK_WEIGHTS, np.float32))
        *_, weights = self.stored.read(block_id)["weights"].chunk(0).buffers()
        return MaxEnt(self.priors, np.frombuffer(weights, np.float32, BLOCK_WEIGHTS))

    def gains(self, ranks: np.ndarray, history: np.ndarray) -> np.ndarray:
        """Compute ``MaxEnt.gains`` across blocks, loading each required block once."""
        gains = np.empty(len(ranks))
        for block_id, indices in self._deal(history[0]):
            gains[indices] = self.block(block_id).gains(
                ranks[indices], history.take(indices, axis=1)
            )
        return gains

    def learn(
        self, ranks: np.ndarray, tokens: np.ndarray, learning_rate: float, seed: int
    ) -> Iterator[pa.Table]:
        """Run one training pass over complete, concatenated texts and yield ``DELTA_SCHEMA`` rows."""
        for block_id, indices in self._deal(np.roll(tokens, 1)):
            history = build_histories(tokens, indices)
            yield _encode_block_delta(
                block_id,
                self.block(block_id).learn(
                    ranks[indices], history, learning_rate, seed
                ),
            )

    def updated(self, deltas: DataFrame) -> "WeightBlocks":
        """Write updated blocks, averaging each weight's delta over the shards that changed it."""
        all_block_ids = deltas.sparkSession.range(self.count, numPartitions=1).toDF(
            "block"
        )
        deltas = deltas.unionByName(all_block_ids, allowMissingColumns=True)
        partitioned = deltas.repartitionById(self.count, deltas["block"].cast("int"))
        blocks = partitioned.mapInArrow(self._apply, "block bigint, weights binary")
        # Blocks are read far more often than they are written, so they are not compressed.
        return replace(self, stored=Shards.write(blocks, "block", self.count, "none"))

    def _deal(self, previous_tokens: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Group tokens by block, yielding each used block's ID and its ascending token indices."""
        block_ids = (
            previous_tokens.astype(np.uint32) * _HASH_MULTIPLIER >> 8
        ) % self.count
        order = np.argsort(
            block_ids.astype(np.min_scalar_type(self.count)), kind="stable"
        )
        groups = np.split(order.astype(np.int32), np.bincount(block_ids).cumsum())
        return (
            (block_id, indices)
            for block_id, indices in enumerate(groups)
            if len(indices)
        )

    def _apply(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Per weight, the high 32 bits sum the steps and the low 32 bits count contributing shards.
        accumulators = defaultdict(lambda: np.zeros(BLOCK_WEIGHTS, "<i8"))
        for delta in (row for batch in batches for row in batch.to_pylist()):
            acc = accumulators[delta["block"]]
            if delta["cells"]:
                indices = decompress_ints(delta["cells"], np.int32).cumsum()
                np.add.at(
                    acc,
                    indices,
                    decompress_ints(delta["steps"], np.int8).astype(np.int64) << 32 | 1,
                )
        for block_id, acc in accumulators.items():
            shard_counts, step_sums = acc.view("<i4").reshape(-1, 2).T
            mean_delta = (
                np.divide(step_sums, np.maximum(shard_counts, 1), dtype=np.float32)
                * _QUANTIZATION_STEP
            )
            weights = self.block(block_id).weights + mean_delta
            yield pa.record_batch({"block": [block_id], "weights": [weights.tobytes()]})


def _encode_block_delta(block_id: int, change: np.ndarray) -> pa.Table:
    """Encode a block's weight delta as a ``DELTA_SCHEMA`` row. Modifies ``change`` in place."""
    change /= _QUANTIZATION_STEP
    steps = np.rint(change, out=change).clip(-127, 127, out=change).astype(np.int8)
    indices = np.flatnonzero(steps != 0).astype(np.int32)
    encoded_indices = compress_ints(np.diff(indices, prepend=np.int32(0)))
    return pa.table(
        {
            "block": [block_id],
            "cells": [encoded_indices],
            "steps": [compress_ints(steps[indices])],
        }
    )
