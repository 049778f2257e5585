"""Cluster near-duplicates by SimHash, using a range join on fingerprint segment bit counts.

Each fingerprint maps to a 32-dimensional point whose coordinates are the popcounts of its two-bit
segments. Flipping a bit changes one coordinate by one, so Manhattan distance is a lower bound on
Hamming distance.

Points within distance *d* differ on at most *d* axes. With the axes split into *g* bands, they
therefore share a unit cell in at least one of the grids that omit *d* bands. The range join only
compares points in the same cell, first by the lower bound and then by exact Hamming distance.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from scenecat.functions.evaluation import ColumnOrName
from scenecat.llm.arrays import explode_indices
from scenecat.llm.documents import select_id_and_text, keep_representatives
from scenecat.llm.words import Words, map_texts
from scenecat.operators.components import connected_components
from scenecat.operators.skew import lookup, split_skewed_groups
from scenecat.session import materialize

# Maximum number of points a task compares pairwise; larger cells are split into tiles.
MAX_CELL_POINTS = 2048

_HASH_SEED = 42
_NUM_AXES = 32
_LOW_BIT_OF_EACH_SEGMENT = 0x5555555555555555

# Cost model: the probability that two random segments have equal counts, and the cost of shuffling
# a row, measured in comparisons. These only tune the number of grids and do not affect the result.
_EQUAL_COUNT_PROBABILITY = 3 / 8
_ROW_COST = 100


def fingerprint(text: ColumnOrName, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of the full text as a signed integer.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles. A text
    shorter than ``shingle_words`` is a single shingle; a null text or one with no words gives zero.
    """
    return map_texts(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint", text
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``.
    ``component_id`` is the smallest ``doc_id`` in the connected component, and is null only if all
    its ids are null. Null and empty texts have fingerprint zero and are matched like any other.
    Duplicate rows get the same result, other columns are ignored, and empty input gives empty
    output. Long texts are not truncated and need about twenty times their size in memory.
    """
    return _label_documents(docs, shingle_words, max_distance).drop("group")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per cluster, with all columns: smallest id, then smallest text."""
    decisions = _label_documents(docs, shingle_words, max_distance).selectExpr(
        "doc_id", "fingerprint AS mark", "`group`", "doc_id <=> component_id AS kept"
    )
    return keep_representatives(docs, decisions, fingerprint("text", shingle_words))


def label_components(
    fingerprints: DataFrame,
    max_distance: int = 4,
    max_cell_points: int = MAX_CELL_POINTS,
) -> DataFrame:
    """Add ``component_id`` and ``group`` to rows of ``doc_id`` and ``fingerprint``.

    The input is scanned twice. ``group`` is one of the component's fingerprints, so it identifies
    the component even if ids are not unique. Equal fingerprints are deduplicated into one point,
    so a large set of exact duplicates costs no more than a single text.
    """
    points = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = materialize(
        _range_join(points.select("fingerprint"), max_distance, max_cell_points)
    )
    connected = points.join(
        connected_components(edges).toDF("fingerprint", "group"), "fingerprint"
    )
    connected = materialize(connected)
    min_ids = connected.groupBy("group").agg(F.min("first_id").alias("leader"))
    with_min_ids = lookup(connected, min_ids, ["group"]).drop("first_id")
    labels = points.join(with_min_ids, "fingerprint", "left").select(
        "fingerprint",
        coalesce("leader", "first_id").alias("component_id"),
        coalesce("group", "fingerprint").alias("group"),
    )
    return lookup(fingerprints, labels, ["fingerprint"]).select(
        "doc_id", *labels.columns
    )


def _label_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprints = select_id_and_text(docs).select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    return label_components(materialize(fingerprints), max_distance)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words.between_spaces(texts)
    joined, starts = words.spaced()
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_idx, position = explode_indices(shingle_counts)
    start_word = words.offsets[text_idx] + position
    end_word = np.minimum(start_word + shingle_words, words.offsets[text_idx + 1])
    slices = map(
        slice, memoryview(starts[start_word]), memoryview(starts[end_word] - 1)
    )
    digests = map(
        xxhash.xxh64_intdigest, map(joined.__getitem__, slices), repeat(_HASH_SEED)
    )
    hash_bytes = (
        np.fromiter(digests, "<u8", len(text_idx)).view(np.uint8).reshape(-1, 8)
    )

    # Count set bits one byte at a time: the histogram of byte values times each value's bits.
    bit_table = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
        float
    )
    result = np.empty((len(texts), 8), np.uint8)
    for byte in range(8):
        histogram = np.bincount(
            text_idx * 256 + hash_bytes[:, byte], minlength=256 * len(texts)
        )
        bit_counts = histogram.reshape(-1, 256) @ bit_table
        result[:, byte] = np.packbits(2 * bit_counts > shingle_counts[:, None])
    return pa.array(result.view("<i8").ravel())


def _encode_segment_counts(bits: Column) -> Column:
    """Encode segment counts in unary (00, 01, 11) so Hamming distance equals Manhattan distance."""
    low = bits.bitwiseAND(_LOW_BIT_OF_EACH_SEGMENT)
    high = shiftrightunsigned(bits, 1).bitwiseAND(_LOW_BIT_OF_EACH_SEGMENT)
    return low.bitwiseOR(high).bitwiseOR(shiftleft(low.bitwiseAND(high), 1))


def _build_grid_masks(num_points: int, max_distance: int) -> list[int]:
    """Build one axis bitmask per grid. Larger inputs get more grids, with finer, sparser cells."""
    if not 0 <= max_distance <= _NUM_AXES - 2:
        raise ValueError(f"max_distance must be from 0 to {_NUM_AXES - 2}")

    def estimate_cost(num_bands: int) -> float:
        cell_size = num_points * _EQUAL_COUNT_PROBABILITY ** (
            _NUM_AXES * (1 - max_distance / num_bands)
        )
        return math.comb(num_bands, max_distance) * (_ROW_COST + cell_size / 2)

    num_bands = min(range(max_distance + 2, _NUM_AXES + 1), key=estimate_cost)
    bands = [
        sum(3 << 2 * axis for axis in range(band, _NUM_AXES, num_bands))
        for band in range(num_bands)
    ]
    masks = [sum(subset) for subset in combinations(bands, num_bands - max_distance)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _range_join(
    points: DataFrame, max_distance: int, max_cell_points: int
) -> DataFrame:
    """Return ``(node, other)`` edges that connect all near-duplicates without listing each pair."""
    grids = lit(_build_grid_masks(points.count(), max_distance)).cast("array<bigint>")
    counts = _encode_segment_counts(col("fingerprint"))
    bucketed = points.withColumn("grid", explode(grids)).select(
        xxhash64("grid", counts.bitwiseAND(col("grid"))).alias("cell"), "fingerprint"
    )
    cells, skewed = split_skewed_groups(bucketed, ["cell"], max_cell_points)
    if skewed is not None:
        cells = cells.unionByName(_split_skewed_cells(skewed, max_cell_points))
    sorted_cells = (
        cells.repartition("cell")
        .sortWithinPartitions("cell")
        .withColumn("counts", counts)
    )
    find_edges = partial(_link_cells, max_distance=max_distance)
    return sorted_cells.mapInArrow(find_edges, "node bigint, other bigint").distinct()


def _split_skewed_cells(skewed: DataFrame, max_cell_points: int) -> DataFrame:
    """Hash each skewed cell into small buckets and create a new cell for every pair of buckets."""
    num_buckets = ceil(2 * col("group_rows") / max_cell_points)
    bucket = pmod(xxhash64("fingerprint"), num_buckets)
    other_bucket = col("other")
    replicated = skewed.withColumn("other", explode(sequence(lit(0), num_buckets - 1)))
    tile = xxhash64("cell", least(bucket, other_bucket), greatest(bucket, other_bucket))
    return replicated.where(bucket != other_bucket).select(
        tile.alias("cell"), "fingerprint"
    )


def _link_cells(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges for rows sorted by cell, buffering each batch's last cell as it may continue."""
    pending = np.empty((3, 0), np.int64)
    for batch in batches:
        columns = [batch[name].to_numpy() for name in ("cell", "counts", "fingerprint")]
        rows = np.hstack([pending, columns])
        complete, pending = np.hsplit(rows, np.searchsorted(rows[0], rows[0, -1:]))
        yield _find_spanning_links(*complete, max_distance)
    yield _find_spanning_links(*pending, max_distance)


def _find_spanning_links(
    cells: np.ndarray, counts: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Compare points pairwise within each cell and link each to its local component's root."""

    def filter_by_distance(codes: np.ndarray, rows: np.ndarray, lag: int) -> np.ndarray:
        diff_bits = (codes[rows] ^ codes[rows + lag]).view(np.uint64)
        return rows[np.bitwise_count(diff_bits) <= max_distance]

    nodes, node_idx = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    rows = np.arange(len(cells))
    remaining_in_cell = np.searchsorted(cells, cells, side="right") - rows - 1
    for lag in range(1, remaining_in_cell.max(initial=0) + 1):
        rows = rows[remaining_in_cell[rows] >= lag]
        matches = filter_by_distance(
            fingerprints, filter_by_distance(counts, rows, lag), lag
        )
        roots = _union_components(roots, node_idx[matches], node_idx[matches + lag])
    is_non_root = nodes != nodes[roots]
    return pa.record_batch(
        {"node": nodes[is_non_root], "other": nodes[roots][is_non_root]}
    )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of each node pair in a union-find forest with full path compression."""
    while (roots[left] != roots[right]).any():
        pair_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*pair_roots), np.minimum(*pair_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
