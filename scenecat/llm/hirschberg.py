"""Find the minimum-cost path through a trellis with few states and many steps, in linear space.

A *step* is a list of allowed moves (state transitions). Forward and backward passes determine the
optimal state at the midpoint, and each half is then solved recursively (Hirschberg, *A linear space
algorithm for computing maximal common subsequences*, 1975). Ties between equal-cost paths are
broken by the lower ``order`` at the first move where they differ.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple


class Move(NamedTuple):
    """The optimal transition between two states in a single step."""

    source: int
    target: int
    cost: int
    order: str | int


Steps = Sequence[Sequence[Move]]


def find_best_path(steps: Steps, source: int, target: int) -> Iterator[Move]:
    """Yield each move on the best path from ``source`` to ``target``; needs at least one step."""
    if len(steps) == 1:
        yield next(
            move for move in steps[0] if (move.source, move.target) == (source, target)
        )
        return
    first_half = steps[: len(steps) // 2]
    second_half = steps[len(steps) // 2 :]
    best_paths = _forward_pass(first_half, source)
    costs_to_end = _backward_pass(second_half, target)
    *_, mid_state = min(
        (cost + costs_to_end.get(state, math.inf), rank, state)
        for state, (cost, rank) in best_paths.items()
    )
    yield from find_best_path(first_half, source, mid_state)
    yield from find_best_path(second_half, mid_state, target)


def summarise(steps: Steps) -> list[Move]:
    """Collapse ``steps`` into one equivalent step, preserving costs and tie-breaking order."""
    return [
        Move(source, target, cost, rank)
        for source in sorted({move.source for move in steps[0]})
        for target, (cost, rank) in _forward_pass(steps, source).items()
    ]


def _forward_pass(steps: Steps, start: int) -> dict[int, tuple[int, int]]:
    """Return the cost and tie-breaking rank of the best path to each state reached from ``start``."""
    best_paths = {start: (0, 0)}
    for moves in steps:
        candidates = {}
        for source, target, move_cost, order in moves:
            if source in best_paths:
                cost, rank = best_paths[source]
                candidate = cost + move_cost, rank, order
                candidates[target] = min(candidate, candidates.get(target, candidate))
        ranked_states = sorted(candidates, key=lambda state: candidates[state][1:])
        best_paths = {
            state: (candidates[state][0], rank)
            for rank, state in enumerate(ranked_states)
        }
    return best_paths


def _backward_pass(steps: Steps, end: int) -> dict[int, int]:
    """Return the minimum cost to ``end`` from each state that can reach it."""
    costs_to_end = {end: 0}
    for moves in reversed(steps):
        source_costs = {}
        for source, target, move_cost, _ in moves:
            if target in costs_to_end:
                source_costs[source] = min(
                    move_cost + costs_to_end[target], source_costs.get(source, math.inf)
                )
        costs_to_end = source_costs
    return costs_to_end
