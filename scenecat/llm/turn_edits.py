"""Edit operations and costs for repairing the turns of a conversation.

A valid conversation is empty, or has an optional system turn followed by user/assistant pairs.
The four states track the role of the last turn. A turn's *kind* is one character: its role's
initial (``o`` for any other role), upper-cased if its text is truncated, or ``UNUSABLE`` if the
turn must be deleted.
"""

from scenecat.llm.hirschberg import Move

START, SYSTEM, USER, ASSISTANT = range(4)

# Cost per edit code: Keep, Rerole (change role), Delete, Insert. Retaining a truncated turn adds
# ``TRUNCATION_COST``.
EDIT_COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATION_COST = 1

UNUSABLE = "-"

# Sentinel kind that follows a conversation's last turn and transitions back to ``START``.
END = "$"

_ALLOWED_TRANSITIONS = {
    START: {"s": SYSTEM, "u": USER},
    SYSTEM: {"u": USER},
    USER: {"a": ASSISTANT},
    ASSISTANT: {"u": USER},
}
_CLOSING_INSERTS = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
_ROLES = {USER: "user", ASSISTANT: "assistant"}


def _next_expected_state(state: int) -> int:
    return ASSISTANT if state == USER else USER


def _compute_best_moves(kind: str) -> list[Move]:
    """Return the cheapest move per (source, target) pair for a turn, breaking ties by edit codes.

    A move is zero or more inserts followed by the turn's own edit. Because inserts belong to the
    turn after them, no path's edit string is a prefix of a competing path's.
    """
    truncation_penalty = TRUNCATION_COST * kind.isupper()
    candidates = []
    for source in _ALLOWED_TRANSITIONS:
        state = source
        for inserts in ("", "I", "II"):
            targets = {"D": state}
            if kind != UNUSABLE:
                targets |= {
                    "R": _next_expected_state(state),
                    "K": _ALLOWED_TRANSITIONS[state].get(kind.lower()),
                }
            for edit, target in targets.items():
                if target is not None:
                    cost = sum(
                        map(EDIT_COSTS.get, inserts + edit)
                    ) + truncation_penalty * (edit != "D")
                    candidates.append(Move(source, target, cost, inserts + edit))
            state = _next_expected_state(state)
    return list({move[:2]: move for move in sorted(candidates, reverse=True)}.values())


MOVES = {kind: _compute_best_moves(kind) for kind in f"suaoSUAO{UNUSABLE}"}
MOVES[END] = [
    Move(s, START, n * EDIT_COSTS["I"], n * "I") for s, n in _CLOSING_INSERTS.items()
]


def decode_edit_path(path: list[Move]) -> list[tuple[str, int | None, str | None]]:
    """Return (edit, original index or None, new role or None) for each turn after the repair."""
    turns = []
    for index, move in enumerate(path):
        state = move.source
        for edit in move.order.replace("D", ""):
            state = _next_expected_state(state)
            role = None if edit == "K" else _ROLES[state]
            turns.append((edit, None if edit == "I" else index, role))
    return turns
