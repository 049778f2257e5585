"""Pure-Python reference implementation of conversation repair, used as a test oracle."""

import re
from itertools import pairwise

WHITESPACE = " \t\n\x0b\x0c\r"
VALID_ROLE_SEQUENCE = re.compile("(s?(ua)+)?")
VALID_ROLE_PREFIX = re.compile("s?(ua)*u?")


def reference_repair(turns: list[tuple]) -> tuple:
    """Compute the minimum-cost repair of a conversation.

    Returns the gap count, the blank, duplicate and truncated counts, the number of invalid role
    transitions, the cost, the audit string and the repaired (role, text) pairs. Uses dynamic
    programming, keeping the best repair of the turns so far, in full, for each last role.
    """
    turns = sorted(
        turns, key=lambda turn: (turn[0] is not None, turn[0] or 0, *turn[1:])
    )
    messages = [turn[1:] for turn in turns]
    faults = [_detect_fault(turn, messages[:i]) for i, turn in enumerate(messages)]

    repairs = _with_inserts([(0, "", ())])
    for (role, text), fault in zip(messages, faults):
        edits = [(3, "D", ())]
        if fault not in ("blank", "duplicate"):
            penalty = int(fault == "truncated")
            edits.append((penalty, "K", ((role, text),)))
            edits += [
                (2 + penalty, "R", ((new_role, text),))
                for new_role in ("user", "assistant")
            ]
        repairs = _with_inserts(_extend_repairs(repairs, edits))
    cost, audit, repaired = min(
        r for r in repairs if VALID_ROLE_SEQUENCE.fullmatch(_role_initials(r[2]))
    )

    turn_numbers = {turn[0] for turn in turns} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        a + b not in ("su", "ua", "au") for a, b in pairwise(_role_initials(messages))
    )
    fault_counts = map(faults.count, ("blank", "duplicate", "truncated"))
    return gaps, *fault_counts, invalid_transitions, cost, audit, list(repaired)


def _detect_fault(turn: tuple, previous_turns: list[tuple]) -> str | None:
    text = turn[1].rstrip(WHITESPACE)
    if not text:
        return "blank"
    return (
        "duplicate"
        if turn in previous_turns
        else None if text[-1] in ".!?" else "truncated"
    )


def _role_initials(messages) -> str:
    return "".join(role[:1] or " " for role, _ in messages)


def _extend_repairs(repairs: list[tuple], edits: list[tuple]) -> list[tuple]:
    best_by_last_role = {}
    candidates = (
        tuple(a + b for a, b in zip(repair, edit))
        for repair in repairs
        for edit in edits
    )
    for repair in sorted(candidates):
        if VALID_ROLE_PREFIX.fullmatch(initials := _role_initials(repair[2])):
            best_by_last_role.setdefault(initials[-1:], repair)
    return list(best_by_last_role.values())


def _with_inserts(repairs: list[tuple]) -> list[tuple]:
    edits = [(0, "", ()), (2, "I", (("user", ""),)), (2, "I", (("assistant", ""),))]
    for _ in range(3):
        repairs = _extend_repairs(repairs, edits)
    return repairs
