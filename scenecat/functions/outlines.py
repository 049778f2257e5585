"""Compute the boundary of a union of shapes with a vectorized Arrow UDF.

Shapes and their unions are both stored as signed edges (see ``geometry``), so unions can be merged
again. Splitting the plane at every vertex and intersection gives vertical slabs in which edges keep
their order. Sweeping up a slab, the boundary is where the coverage count changes to or from zero.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from scenecat.functions.evaluation import ColumnOrName
from scenecat.functions.geometry import EDGES_TYPE

# Merge a few shapes at a time, because intersections grow quadratically with the shape count.
_MERGE_FAN_IN = 4

# Batches over the edge limit are split in half, and each sweep processes edge-edge or edge-slab
# pairs in chunks of about the pair limit. This keeps memory linear in the edge count of one union.
MAX_EDGES_PER_SWEEP = 20_000
MAX_PAIRS_PER_STEP = 200_000


def union_edges(shapes: ColumnOrName) -> Column:
    """Return the boundary edges of the union of an array of shapes."""
    return arrow_udf(_union_batch, EDGES_TYPE)(shapes)


def _union_batch(groups: pa.Array) -> pa.Array:
    shapes = groups.flatten()
    flat_edges = shapes.flatten()
    if len(flat_edges) > MAX_EDGES_PER_SWEEP and (mid := len(groups) // 2):
        return pa.concat_arrays(
            [_union_batch(groups[:mid]), _union_batch(groups[mid:])]
        )
    shape_group_ids, shape_idx = _expand_ranges(
        np.zeros(len(groups), int), _lengths(groups)
    )
    group_ids, part_ids = (
        np.repeat(values, _lengths(shapes)) for values in (shape_group_ids, shape_idx)
    )
    edges = np.array([column.to_numpy() for column in flat_edges.flatten()])
    while part_ids.any():
        part_ids = part_ids // _MERGE_FAN_IN
        source_idx, edges = _union_boundary(
            group_ids * (part_ids.max() + 1) + part_ids, edges
        )
        group_ids = group_ids[source_idx]
        part_ids = part_ids[source_idx]
    offsets = np.searchsorted(group_ids, np.arange(len(groups) + 1)).astype(np.int32)
    merged = pa.StructArray.from_arrays(list(edges), flat_edges.type.names)
    return pa.ListArray.from_arrays(offsets, merged)


def _union_boundary(
    union_ids: np.ndarray, edges: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the source edge indices and the segments of ``edges`` on each union's boundary."""
    x0, _, x1, _, _ = edges
    slab_bounds, first, last = _split_into_slabs(union_ids, x0, x1)
    crossing_edge, crossing_x = _find_crossings(edges, first, last)
    slab_bounds, first, last = _split_into_slabs(
        union_ids, x0, x1, union_ids[crossing_edge], crossing_x
    )

    start_counts, end_counts = (
        np.bincount(idx, minlength=len(slab_bounds)) for idx in (first, last)
    )
    chunks = (
        _slab_boundary(
            edges, slab_bounds, first.clip(start, stop), last.clip(start, stop)
        )
        for start, stop in _chunk_ranges(np.cumsum(start_counts - end_counts))
    )
    return tuple(map(np.hstack, zip(*chunks)))


def _slab_boundary(
    edges: np.ndarray, slab_bounds: np.ndarray, first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``_union_boundary`` for a range of slabs, where each edge spans ``[first, last)``."""
    edge, slab = _expand_ranges(first, last - first)
    y_order = np.lexsort(
        (
            _interpolate_y(
                edges[:, edge], (slab_bounds[slab] + slab_bounds[slab + 1]) / 2
            ),
            slab,
        )
    )
    depth_delta = -edges[4, edge[y_order]]
    depth_above = np.cumsum(depth_delta)
    boundary_idx = np.sort(
        y_order[(depth_above > 0) != (depth_above - depth_delta > 0)]
    )
    edge = edge[boundary_idx]
    slab = slab[boundary_idx]

    is_start = (np.diff(edge, prepend=-1) != 0) | (np.diff(slab, prepend=-1) != 1)
    source_idx = edge[is_start]
    left = slab_bounds[slab[is_start]]
    right = slab_bounds[slab[np.roll(is_start, -1)] + 1]
    lines = edges[:, source_idx]
    return source_idx, np.array(
        [
            left,
            _interpolate_y(lines, left),
            right,
            _interpolate_y(lines, right),
            lines[4],
        ]
    )


def _split_into_slabs(
    union_ids: np.ndarray,
    x0: np.ndarray,
    x1: np.ndarray,
    extra_union_ids: ArrayLike = (),
    extra_x: ArrayLike = (),
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each union's sorted distinct x values and each edge's start and end index in them."""
    all_ids = np.concatenate([union_ids, union_ids, extra_union_ids])
    x = np.concatenate([x0, x1, extra_x])
    # Complex numbers sort by their real part first, so this sorts by (union id, x).
    unique_keys, inverse = np.unique(all_ids + 1j * x, return_inverse=True)
    return unique_keys.imag, inverse[: len(x0)], inverse[len(x0) : 2 * len(x0)]


def _find_crossings(
    edges: np.ndarray, first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge index and the x value for each intersection of edges that share a slab."""
    order = np.argsort(first)
    next_idx = np.arange(1, len(order) + 1)
    candidate_counts = np.searchsorted(first[order], last[order]) - next_idx
    y_min, y_max = np.sort(edges[1:4:2, order], axis=0)
    crossings = []
    for start, stop in _chunk_ranges(candidate_counts):
        idx_a, idx_b = _expand_ranges(
            next_idx[start:stop], candidate_counts[start:stop]
        )
        idx_a += start
        y_overlaps = (y_min[idx_a] < y_max[idx_b]) & (y_min[idx_b] < y_max[idx_a])
        idx_a = order[idx_a[y_overlaps]]
        idx_b = order[idx_b[y_overlaps]]
        edges_a, edges_b = edges[:, idx_a], edges[:, idx_b]
        left, right = edges_b[0], np.minimum(edges_a[2], edges_b[2])
        left_dy, right_dy = (
            _interpolate_y(edges_a, x) - _interpolate_y(edges_b, x)
            for x in (left, right)
        )
        intersects = left_dy * right_dy < 0
        fraction = left_dy[intersects] / (left_dy - right_dy)[intersects]
        crossings.append(
            (
                idx_a[intersects],
                left[intersects] + (right - left)[intersects] * fraction,
            )
        )
    return tuple(map(np.concatenate, zip(*crossings)))


def _chunk_ranges(pair_counts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Split indices into consecutive ranges of about ``MAX_PAIRS_PER_STEP`` pairs each."""
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(pair_counts) // MAX_PAIRS_PER_STEP)) + 1
    )
    return pairwise([0, *split_points, len(pair_counts)])


def _interpolate_y(edges: np.ndarray, x: np.ndarray) -> np.ndarray:
    x0, y0, x1, y1, _ = edges
    return y0 + (y1 - y0) * (x - x0) / (x1 - x0)


def _expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs ``(i, starts[i] + k)`` for ``0 <= k < counts[i]``."""
    range_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - np.cumsum(counts) + counts)[range_idx],
    )


def _lengths(lists: pa.Array) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()
