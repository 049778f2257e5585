"""Tokenize Arrow batches of text into words without allocating a Python object per word.

Invalid UTF-8 bytes are converted to the replacement character before they reach Python.
"""

import string
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from scenecat.functions.evaluation import ColumnOrName, as_column
from scenecat.llm.arrays import (
    GOLDEN_RATIO_64,
    explode_indices,
    list_sums,
    mix64,
    sizes_to_offsets,
)

# Approximate sizes of the batches sent to Python and of the blocks they are processed in. With
# these limits, a task's memory usage depends only on its longest text.
BATCH_BYTES = 4 << 20
BLOCK_BYTES = 1 << 19

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SPACE = ord(" ")
_PADDING = b" " * 8
_PACKED_SPACES = np.uint64(int.from_bytes(_PADDING))
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: str) -> bytes:
    """Build a ``bytes.translate`` table that maps ``separators`` to spaces."""
    return bytes(_SPACE if chr(code) in separators else code for code in range(256))


_WHITESPACE_TO_SPACE = _build_translation_table(string.whitespace)
_PUNCTUATION_TO_SPACE = _build_translation_table(
    "".join(c for c in map(chr, range(128)) if not c.isalnum())
)


def blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> list[slice]:
    """Split a batch into slices of about ``max_bytes``. Individual texts are never split."""
    starts = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    split_points = np.flatnonzero(np.diff(starts // max_bytes)) + 1
    return [
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(texts)])
    ]


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: ColumnOrName
) -> Column:
    """Apply ``func`` to a text column block by block as an Arrow UDF, giving one value per text."""

    def in_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[block]) for block in blocks(texts)])

    _set_default_batch_bytes(SparkSession.active())
    return arrow_udf(in_blocks, return_type)(
        make_valid_utf8(as_column(text).cast("string"))
    )


def map_blocks(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Run ``mapInArrow`` with each batch's ``text`` column limited to about ``max_bytes``."""

    def in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(
            b[block] for b in batches for block in blocks(b["text"], max_bytes)
        )
        # Python workers are reused, and NumPy cannot use memory retained by Arrow's pool.
        pa.default_memory_pool().release_unused()

    _set_default_batch_bytes(df.sparkSession)
    return df.withColumn("text", make_valid_utf8("text")).mapInArrow(in_blocks, schema)


def _set_default_batch_bytes(spark: SparkSession) -> None:
    """Cap the Arrow batch size if unset, as the JVM and Python each hold several copies of a batch."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


class Words:
    """The words in a block of texts, stored as byte ranges of one buffer. Null texts have no words.

    The words of text ``i`` have indices from ``offsets[i]`` to ``offsets[i + 1]`` (exclusive).
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        encoded = texts.fill_null("").cast(pa.large_binary())
        joined = b" ".join([b"", *encoded.to_pylist(), _PADDING]).translate(
            translation_table
        )
        self._bytes = np.frombuffer(joined, np.uint8)
        self._inside = self._bytes != _SPACE
        boundaries = np.flatnonzero(self._inside[1:] != self._inside[:-1]) + 1
        self._starts = np.ascontiguousarray(boundaries[::2])
        self._lengths = boundaries[1::2] - self._starts
        text_starts = sizes_to_offsets(pc.binary_length(encoded).to_numpy() + 1)
        self.offsets = np.searchsorted(self._starts, text_starts)
        self.counts = np.diff(self.offsets)

    @classmethod
    def between_spaces(cls, texts: pa.Array, keep_case: bool = False) -> "Words":
        """Tokenize on ASCII whitespace, lowercasing A-Z unless ``keep_case`` is set."""
        return cls(
            texts, _WHITESPACE_TO_SPACE if keep_case else _WHITESPACE_TO_SPACE.lower()
        )

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> "Words":
        """Tokenize into lowercase runs of Unicode letters, marks and digits."""
        cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
        return cls(pc.utf8_lower(cleaned), _PUNCTUATION_TO_SPACE)

    def hashes(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return unsigned 64-bit hashes of the words at ``indices``, computed in 8-byte chunks."""
        starts = self._starts[indices]
        lengths = self._lengths[indices]
        chunk_counts = (lengths + 7) >> 3
        word_idx, chunk_idx = explode_indices(chunk_counts)
        padding_bits = 8 * np.maximum(8 * chunk_idx + 8 - lengths[word_idx], 0)
        chunks = self._eights(starts[word_idx] + 8 * chunk_idx) << padding_bits.view(
            np.uint64
        )
        return list_sums(
            mix64(chunks + (chunk_idx.view(np.uint64) + 1) * GOLDEN_RATIO_64),
            sizes_to_offsets(chunk_counts),
        )

    def strings(self) -> pa.Array:
        """Return all words as an Arrow string array."""
        offsets_buffer = pa.py_buffer(sizes_to_offsets(self._lengths).astype(np.int32))
        data_buffer = pa.py_buffer(self._bytes[self._inside])
        return pa.StringArray.from_buffers(
            len(self._lengths), offsets_buffer, data_buffer
        )

    def strings_at(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices``, which must be in ascending order."""
        starts = self._starts[indices]
        boundaries = np.append(
            0, np.column_stack([starts, starts + self._lengths[indices]])
        )
        offsets_buffer = pa.py_buffer(boundaries.astype(np.int32))
        data_buffer = pa.py_buffer(self._bytes)
        with_gaps = pa.StringArray.from_buffers(
            len(boundaries) - 1, offsets_buffer, data_buffer
        )
        return with_gaps.take(np.arange(1, len(with_gaps), 2))

    def packed(self) -> tuple[np.ndarray, np.ndarray]:
        """Pack the first 16 bytes of each word into two zero-padded 64-bit integers.

        The pair uniquely identifies any word shorter than 16 bytes. The top byte of the second
        integer is zero only for such words.
        """
        long_indices = np.flatnonzero(self._lengths > 8)
        tails = np.zeros(len(self._starts), np.uint64)
        tails[long_indices] = self._lane(
            self._starts[long_indices] + 8, self._lengths[long_indices] - 8
        )
        return self._lane(self._starts, self._lengths), tails

    def tally(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct words and their counts. Short words are counted as packed integers."""
        is_short = self._lengths <= 8
        packed_words = self._lane(self._starts, self._lengths).compress(is_short)
        packed_words, short_counts = np.unique(packed_words, return_counts=True)
        offsets_buffer = pa.py_buffer(
            8 * np.arange(len(packed_words) + 1, dtype=np.int32)
        )
        data_buffer = pa.py_buffer((packed_words ^ _PACKED_SPACES).astype("<u8"))
        short_words = pc.ascii_rtrim(
            pa.StringArray.from_buffers(len(packed_words), offsets_buffer, data_buffer),
            " ",
        )
        long_words, long_counts = (
            self.strings_at(np.flatnonzero(~is_short)).value_counts().flatten()
        )
        return pa.concat_arrays([short_words, long_words]), np.append(
            short_counts, long_counts
        )

    def distinct_counts(self) -> np.ndarray:
        """Count the distinct words in each text."""
        word_ids = self.strings().dictionary_encode().indices.to_numpy()
        text_word_keys = np.sort(
            np.repeat(np.arange(len(self.counts)) << 32, self.counts) | word_ids
        )
        return list_sums(np.diff(text_word_keys, prepend=-1) != 0, self.offsets)

    def byte_counts(self, min_char: str, max_char: str) -> np.ndarray:
        """Count the characters in an inclusive ASCII range in the words of each text."""
        positions = np.flatnonzero(
            (self._bytes >= ord(min_char)) & (self._bytes <= ord(max_char))
        )
        return np.diff(
            positions.searchsorted(
                np.append(self._starts, len(self._bytes))[self.offsets]
            )
        )

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return a buffer of all words, each followed by one space, and their start offsets in it."""
        keep_mask = self._inside[1:] | self._inside[:-1]
        return self._bytes[1:][keep_mask].tobytes(), sizes_to_offsets(self._lengths + 1)

    def _eights(self, starts: np.ndarray) -> np.ndarray:
        """Read the eight bytes at each offset as a little-endian uint64."""
        return np.ndarray(len(self._bytes) - 7, "<u8", self._bytes, strides=(1,))[
            starts
        ]

    def _lane(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Pack up to eight bytes of each range into a uint64, XORed so that spaces become zero."""
        return (self._eights(starts) ^ _PACKED_SPACES) & _LOW_BYTE_MASKS.take(
            lengths, mode="clip"
        )
