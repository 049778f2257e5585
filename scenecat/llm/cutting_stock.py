"""Solve the cutting-stock problem for a length histogram using column generation.

A *pattern* maps each item length to the number of such items packed into one sequence; its cost is
that sequence's padding. A linear program (LP) chooses how often to use each pattern, and a knapsack
over the dual prices generates improving patterns (Gilmore and Gomory, 1961). The running time
depends only on the sequence length, not on the corpus size.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_SHORT_STAGES = 4
_MAX_PENDING_PIVOTS = 64
_EPSILON = 1e-7

Pattern = Counter[int]


def padding_by_fill(capacity: int) -> np.ndarray:
    """Return the padding per token count: zero at powers of two, otherwise up to ``capacity``."""
    fills = np.arange(capacity + 1)
    return np.where(fills & (fills - 1), capacity - fills, 0)


def count_pattern_tokens(pattern: Pattern) -> int:
    """Return the number of tokens in a sequence packed with this pattern."""
    return sum(length * count for length, count in pattern.items())


def solve_lp_relaxation(
    demand: Mapping[int, int], capacity: int, tolerance: float = 0.01
) -> list[tuple[Pattern, float]]:
    """Return patterns and fractional use counts that meet ``demand`` with minimal padding.

    ``demand[length]`` is the number of items of that length. The search stops once a dual bound
    proves that the optimality gap is less than ``tolerance`` tokens of padding.
    """
    basis = _SimplexBasis(demand, capacity)
    total_tokens = count_pattern_tokens(Counter(demand))
    lower_bound = _padding_lower_bound(demand, capacity)
    while sum(
        map(basis.enter, _generate_candidate_patterns(basis.prices, basis.padding))
    ):
        gaps = (
            basis.costs @ basis.uses - lower_bound,
            total_tokens * basis.best_saving(),
        )
        if min(gaps) < tolerance:
            break
    return [
        pair for pair in zip(basis.patterns, basis.uses.tolist()) if pair[1] > _EPSILON
    ]


def round_solution(
    solution: list[tuple[Pattern, float]], demand: Mapping[int, int]
) -> list[tuple[Pattern, int]]:
    """Round use counts down, then up where remaining demand allows, largest fraction first."""
    remaining = Counter(demand)
    uses = [0] * len(solution)

    def apply_pattern(index: int, times: int) -> None:
        pattern = solution[index][0]
        times = min(
            times, *(remaining[length] // count for length, count in pattern.items())
        )
        uses[index] += times
        remaining.subtract({length: times * count for length, count in pattern.items()})

    for index, (_, fractional_uses) in enumerate(solution):
        apply_pattern(index, int(fractional_uses + _EPSILON))
    for index in sorted(range(len(solution)), key=lambda i: uses[i] - solution[i][1]):
        apply_pattern(index, 1)
    return [(pattern, times) for (pattern, _), times in zip(solution, uses) if times]


class _SimplexBasis:
    """A basic solution of the LP for the simplex method, with one pattern per item length.

    ``prices`` and the columns of ``_inverse`` are indexed by length. Lengths absent from the demand
    are priced at negative infinity so that no pattern includes them. Each pivot is a rank-one
    update of the inverse; updates are buffered and applied in batches as one matrix product.
    """

    def __init__(self, demand: Mapping[int, int], capacity: int):
        self.padding = padding_by_fill(capacity)
        self.patterns, self.uses, self._inverse = _greedy_basis(demand, capacity)
        self.costs = self.padding[
            [count_pattern_tokens(pattern) for pattern in self.patterns]
        ].astype(float)
        in_demand = np.isin(np.arange(capacity + 1), list(demand))
        self.prices = np.where(in_demand, self.costs @ self._inverse, -np.inf)
        self._columns = np.zeros((_MAX_PENDING_PIVOTS, len(demand)))
        self._rows = np.zeros((_MAX_PENDING_PIVOTS, capacity + 1))
        self._waiting = 0

    def best_saving(self) -> float:
        """Solve the full knapsack for the largest per-token saving at the current dual prices."""
        best_values = np.zeros(len(self.prices))
        for fill in range(1, len(best_values)):
            best_values[fill] = np.max(best_values[:fill] + self.prices[fill:0:-1])
        return np.max(
            (best_values - self.padding)[1:] / np.arange(1, len(best_values)), initial=0
        )

    def enter(self, pattern: Pattern) -> bool:
        """Pivot a pattern into the basis if its reduced cost is negative; return whether it was."""
        lengths = list(pattern)
        counts = list(pattern.values())
        cost = self.padding[count_pattern_tokens(pattern)]
        saving = self.prices[lengths] @ counts - cost
        if saving <= _EPSILON:
            return False
        columns = self._columns[: self._waiting]
        rows = self._rows[: self._waiting]
        direction = (
            self._inverse[:, lengths] @ counts - (rows[:, lengths] @ counts) @ columns
        )
        eligible = np.flatnonzero(direction > _EPSILON)
        leaving = eligible[
            np.argmin((self.uses[eligible] + _EPSILON**2) / direction[eligible])
        ]
        step = self.uses[leaving] / direction[leaving]
        pivot_row = (self._inverse[leaving] - columns[:, leaving] @ rows) / direction[
            leaving
        ]
        direction[leaving] -= 1
        self._columns[self._waiting], self._rows[self._waiting] = direction, pivot_row
        self._waiting = (self._waiting + 1) % _MAX_PENDING_PIVOTS
        if not self._waiting:
            self._inverse -= self._columns.T @ self._rows
        self.uses = np.maximum(self.uses - step * direction, 0)
        self.patterns[leaving], self.costs[leaving] = pattern, cost
        self.prices = self.prices - saving * pivot_row
        return True


def _padding_lower_bound(demand: Mapping[int, int], capacity: int) -> int:
    """Return a lower bound on the total padding.

    Gaps of up to ``k`` tokens left by long items can only be filled by items of up to ``k`` tokens.
    """
    longest_exempt = 1 << max((capacity - 1).bit_length() - 1, 0)
    gap_sizes = range(1, capacity - longest_exempt)
    shortfalls = (
        k * (demand.get(capacity - k, 0) - demand.get(k, 0)) for k in gap_sizes
    )
    return max(accumulate(shortfalls, initial=0))


def _greedy_basis(
    demand: Mapping[int, int], capacity: int
) -> tuple[list[Pattern], np.ndarray, np.ndarray]:
    """Build an initial basis, longest item first; return its patterns, use counts and inverse.

    Each pattern is used until the demand for one length is exhausted. The basis matrix is therefore
    triangular, and applying the same elimination steps to an identity matrix yields its inverse.
    """
    remaining = {
        length: float(demand[length]) for length in sorted(demand, reverse=True)
    }
    eliminated = np.eye(capacity + 1)
    patterns = []
    uses = np.zeros(len(remaining))
    inverse = np.zeros((len(remaining), capacity + 1))
    for index in range(len(remaining)):
        pattern = _best_fit_pattern(remaining, capacity)
        limiting_length = min(
            pattern, key=lambda length: remaining[length] / pattern[length]
        )
        uses[index] = remaining[limiting_length] / pattern[limiting_length]
        inverse[index] = eliminated[limiting_length] / pattern[limiting_length]
        for length, count in pattern.items():
            remaining[length] = max(remaining[length] - count * uses[index], 0.0)
            eliminated[length] -= count * inverse[index]
        del remaining[limiting_length]
        patterns.append(pattern)
    return patterns, uses, inverse


def _best_fit_pattern(remaining: Mapping[int, float], capacity: int) -> Pattern:
    """Return the fullest pattern with the longest item, preferring few, high-demand items."""
    free_space = capacity - max(remaining)
    reachable = 1
    for length in remaining:
        while length <= free_space:
            reachable, length = (reachable | reachable << length) & (
                (2 << free_space) - 1
            ), 2 * length

    def score_length(length: int) -> tuple:
        return (
            length == gap,
            min(remaining[length], remaining.get(gap - length, -1)),
            remaining[length],
        )

    pattern, gap = Counter([max(remaining)]), reachable.bit_length() - 1
    while gap:
        best_length = max(
            (n for n in remaining if n <= gap and reachable >> gap - n & 1),
            key=score_length,
        )
        pattern[best_length] += 1
        gap -= best_length
    return pattern


def _generate_candidate_patterns(
    prices: np.ndarray, padding: np.ndarray
) -> Iterator[Pattern]:
    """Yield the best improving patterns containing each length, fewest items first.

    The knapsack is solved in stages. After stage ``k``, ``values[fill]`` is the maximum dual value
    of up to ``k`` more items, minus the resulting padding. Short patterns are the most diverse, so
    longer ones are searched only while no improving pattern has been found.
    """
    fills = np.arange(len(prices))
    values = -padding.astype(float)
    choices = []
    found = False
    while not (found and len(choices) > _SHORT_STAGES):
        savings = prices + values
        for length in np.argsort(-savings, kind="stable")[
            : np.sum(savings > _EPSILON)
        ].tolist():
            item_lengths, found = [length], True
            for choice in reversed(choices):
                item_lengths.append(choice[sum(item_lengths)])
            yield Counter(filter(None, item_lengths))

        # Length 0 is a sentinel for adding no item.
        reachable = sliding_window_view(
            np.append(values, [-np.inf] * fills[-1]), len(fills)
        )
        candidate_values = reachable + np.append(0, prices[1:])
        choice = candidate_values.argmax(axis=1)
        if (candidate_values[fills, choice] <= values + _EPSILON).all():
            return
        values = candidate_values[fills, choice]
        choices.append(choice.tolist())
