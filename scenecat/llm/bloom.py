"""A Bloom filter over 64-bit hashes, built in parallel and small enough to send to every task."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

from scenecat.llm.arrays import hash_combine

# Capping the filter size raises the false positive rate, but never causes false negatives.
MAX_FILTER_BYTES = 32 << 20


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as 64-bit ``words``, using ``probes`` hash functions per member."""

    words: np.ndarray
    probes: int

    @classmethod
    def of(cls, hashes_df: DataFrame, count: int, error_rate: float) -> "BloomFilter":
        """Build a filter from a one-column DataFrame of ``count`` hashes, sized for ``error_rate``."""
        count = max(count, 1)
        optimal_bits = -count * math.log(error_rate) / math.log(2) ** 2
        num_words = min(math.ceil(optimal_bits / 64), MAX_FILTER_BYTES // 8)
        num_probes = max(
            1, round(min(64 * num_words / count * math.log(2), -math.log2(error_rate)))
        )

        def build_partial_filter(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            local_words = np.zeros(num_words, np.uint64)
            for batch in batches:
                hashes = batch[0].to_numpy().view(np.uint64)
                for probe in range(num_probes):
                    np.bitwise_or.at(local_words, *_locate(hashes, probe, num_words))
            nonzero_idx = np.flatnonzero(local_words)
            yield pa.record_batch(
                {"word": nonzero_idx, "bits": local_words[nonzero_idx].view(np.int64)}
            )

        partials_df = hashes_df.mapInArrow(
            build_partial_filter, "word bigint, bits bigint"
        )
        merged = partials_df.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
        words = np.zeros(num_words, np.uint64)
        words[merged["word"].to_numpy()] = merged["bits"].to_numpy().view(np.uint64)
        return cls(words, num_probes)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned ``hashes`` that may be in the filter."""
        indices = np.arange(len(hashes))
        for probe in range(self.probes):
            word_idx, bit_mask = _locate(hashes, probe, len(self.words))
            hits = np.flatnonzero((self.words[word_idx] & bit_mask) != 0)
            indices, hashes = indices[hits], hashes[hits]
        return indices


def _locate(
    hashes: np.ndarray, probe: int, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit mask of each hash for the given probe."""
    probe_hashes = hash_combine(probe, hashes)
    word_idx = ((probe_hashes >> 32) * np.uint64(num_words)) >> 32
    return word_idx.view(np.int64), np.uint64(1) << (probe_hashes & 63)
