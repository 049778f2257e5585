"""A reusable vocabulary index. Arrow alone would rehash the vocabulary for every batch."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scenecat.llm.arrays import GOLDEN_RATIO_64
from scenecat.llm.words import Words


class WordIndex:
    """Exact index lookup in a vocabulary of distinct words that starts with the empty string.

    Short words are looked up in a hash table keyed by their packed bytes. Long words, and words
    that collide with an earlier entry, fall back to Arrow, so list the most frequent words first
    for best performance.
    """

    def __init__(self, vocabulary: pa.Array):
        text = pc.binary_join(
            pa.ListArray.from_arrays([0, len(vocabulary)], vocabulary), " "
        )
        heads, tails = Words.between_spaces(text, keep_case=True).packed()
        self._heads = np.insert(heads, 0, 0)
        self._tails = np.insert(tails, 0, 0)
        self._bits = (2 * len(vocabulary)).bit_length()
        self._places = np.zeros(1 << self._bits, np.int32)
        slots = self._slots(self._heads, self._tails)
        short_indices = np.flatnonzero(self._tails >> 56 == 0)[::-1]
        self._places.put(slots[short_indices], short_indices)
        fallback_indices = np.flatnonzero(
            self._places[slots] != np.arange(len(vocabulary))
        )
        self._others = vocabulary.take(fallback_indices)
        self._other_places = np.append(fallback_indices, -1)

    def find(self, words: Words) -> np.ndarray:
        """Return each word's vocabulary index, or -1 if it is not found."""
        heads, tails = words.packed()
        indices = self._places.take(self._slots(heads, tails))
        is_miss = (self._heads.take(indices) != heads) | (
            self._tails.take(indices) != tails
        )
        misses = np.flatnonzero(is_miss)
        fallback_matches = (
            pc.index_in(words.strings_at(misses), self._others).fill_null(-1).to_numpy()
        )
        indices[misses] = self._other_places[fallback_matches]
        return indices

    def _slots(self, heads: np.ndarray, tails: np.ndarray) -> np.ndarray:
        slots = tails * GOLDEN_RATIO_64
        slots += heads
        slots *= GOLDEN_RATIO_64
        slots >>= 64 - self._bits
        return slots.view(np.int64)
