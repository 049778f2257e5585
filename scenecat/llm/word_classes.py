"""A hierarchical word class tree with one leaf per vocabulary word.

Words are identified by frequency rank. The path to a word selects its class at the root, then one
of ``WIDTH`` branches at each subsequent level. Rarer words have longer paths.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from scenecat.llm.arrays import explode_indices, sizes_to_offsets

_WIDTH_BITS = 6
WIDTH = 1 << _WIDTH_BITS

# Subtree depth of each top-level class. Together the classes cover every 36-bit rank.
_DEPTHS = np.repeat([0, 1, 2, 3, 4, 5, 6], [16, 28, 14, 3, 1, 1, 1])
_CLASS_OFFSETS = sizes_to_offsets(WIDTH**_DEPTHS)
_ROOT_WORDS = np.count_nonzero(_DEPTHS == 0)

# A node ID is first_rank * _HEIGHTS + height above the leaves. The root's ID is 0.
_HEIGHTS = 8

SAMPLING_SLOTS = 8 * WIDTH


def choices(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the token index, node ID and branch of every step on the paths to ``ranks``."""
    root_class = np.searchsorted(_CLASS_OFFSETS, ranks, side="right") - 1
    token_idx, level = explode_indices(_DEPTHS[root_class] + 1)
    offset = (ranks - _CLASS_OFFSETS[root_class])[token_idx]
    shift = _WIDTH_BITS * level
    first_rank = ranks[token_idx] - (offset & ((WIDTH << shift) - 1))
    node = first_rank * _HEIGHTS + level + 1
    branch = (offset >> shift) & (WIDTH - 1)
    root_idx = np.cumsum(_DEPTHS[root_class] + 1) - 1
    node[root_idx], branch[root_idx] = 0, root_class
    return token_idx, node, branch


@dataclass(frozen=True)
class Priors:
    """Unigram probabilities of each node's branches.

    ``unseen`` is the out-of-vocabulary rank, which follows all word ranks. ``table`` has one row
    per non-uniform node in ``uneven``, plus a final row shared by all uniform nodes. Its size
    therefore scales with the number of distinct word counts rather than with the vocabulary size.
    """

    uneven: np.ndarray
    table: np.ndarray
    unseen: int

    @classmethod
    def of_runs(cls, probabilities: np.ndarray, run_lengths: np.ndarray) -> "Priors":
        """Build priors from run-length encoded probabilities; ``unseen`` gets the remaining mass."""
        bounds = sizes_to_offsets(np.append(run_lengths, 1))
        cdf = np.concatenate([[0], np.cumsum(probabilities * run_lengths), [1]])
        breakpoints = np.append(
            bounds[np.flatnonzero(np.diff(probabilities)) + 1], bounds[-2:]
        )
        nonuniform_nodes = np.unique(choices(breakpoints)[1])
        first_rank, height = np.divmod(nonuniform_nodes[1:, None], _HEIGHTS)
        edges = np.vstack(
            [_CLASS_OFFSETS, first_rank + np.arange(WIDTH + 1) * WIDTH ** (height - 1)]
        )
        masses = np.maximum(np.diff(np.interp(edges, bounds, cdf)), 1e-30)
        masses = np.vstack([masses, np.ones(WIDTH)])
        table = (masses / masses.sum(axis=1, keepdims=True)).astype(np.float32)
        return cls(nonuniform_nodes, table, int(bounds[-2]))

    def rows(self, nodes: np.ndarray) -> np.ndarray:
        """Return each node's row index in ``table``."""
        indices = np.searchsorted(self.uneven, nodes)
        return np.where(
            self.uneven.take(indices, mode="clip") == nodes, indices, len(self.uneven)
        )

    @cached_property
    def rivals(self) -> tuple[np.ndarray, np.ndarray]:
        """The negative sampling table and the log importance weight of each branch.

        Every branch gets at least one slot, and more probable branches get more.
        """
        quantiles = (np.arange(SAMPLING_SLOTS - WIDTH) + 0.5) / (SAMPLING_SLOTS - WIDTH)
        quantile_branches = (
            row.searchsorted(quantiles) for row in self.table.cumsum(axis=1)
        )
        slots = np.array(
            [np.append(np.arange(WIDTH), branches) for branches in quantile_branches],
            np.uint8,
        )
        slot_counts = np.array([np.bincount(row) for row in slots])
        return slots, np.log(self.table / slot_counts).astype(np.float32)


class TreePaths:
    """Tree paths (``choices``) for many tokens, computed once per lowest-level class.

    Words in the same lowest-level class share a path except for the branch to the leaf.
    """

    def __init__(self, ranks: np.ndarray, priors: Priors):
        ranks = np.minimum(ranks, np.int64(priors.unseen))
        first_ranks = np.maximum(((ranks - _ROOT_WORDS) & -WIDTH) + _ROOT_WORDS, 0)
        classes = pa.array(first_ranks).dictionary_encode()
        self._classes = classes.indices.to_numpy()
        self._leaves = (ranks - first_ranks).astype(np.uint8)
        class_idx, self._nodes, self._options = choices(classes.dictionary.to_numpy())
        self._rows = priors.rows(self._nodes)
        self._sizes = np.bincount(class_idx)
        self._starts = sizes_to_offsets(self._sizes)

    def choices(
        self, token_slice: slice
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the token index, node ID, priors row and branch of each path step in a slice."""
        classes = self._classes[token_slice].astype(np.intp)
        offsets = sizes_to_offsets(self._sizes.take(classes))
        token_idx = np.zeros(offsets[-1], np.intp)
        token_idx[offsets[1:-1]] = 1
        token_idx.cumsum(out=token_idx)
        step_idx = (self._starts.take(classes) - offsets[:-1]).take(
            token_idx
        ) + np.arange(len(token_idx))
        branch = self._options.take(step_idx)
        branch[offsets[:-1]] = self._leaves[token_slice]
        return token_idx, self._nodes.take(step_idx), self._rows.take(step_idx), branch
