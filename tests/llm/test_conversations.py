"""Test conversation repair against reference implementations, using synthetic chat turns."""

import random
from itertools import groupby, product

import pytest

from scenecat.llm.conversations import (
    COUNT_COLUMNS,
    repair_conversations,
    explode_repaired_turns,
)
from scenecat.llm.hirschberg import find_best_path
from scenecat.llm.turn_edits import END, MOVES, START
from tests.builders import sorted_rows
from tests.llm.chats import VALID_ROLE_SEQUENCE, reference_repair
from tests.llm.corpus import with_conflicting_columns


def table(spark, rows):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return with_conflicting_columns(spark.createDataFrame(rows, schema).coalesce(2))


def brute_force_min_edit_script(kinds):
    inserts = [
        (2 * len(roles), "I" * len(roles), roles)
        for roles in ("", "u", "a", "ua", "au")
    ]
    choices = [inserts]
    for kind in kinds:
        extra_cost = int(kind.isupper())
        keep_or_relabel = [
            (extra_cost, "K", kind.lower()),
            (2 + extra_cost, "R", "u"),
            (2 + extra_cost, "R", "a"),
        ]
        choices += [[(3, "D", ""), *keep_or_relabel * (kind != "-")], inserts]
    scripts = (zip(*script) for script in product(*choices))
    return min(
        (sum(costs), "".join(edits))
        for costs, edits, roles in scripts
        if VALID_ROLE_SEQUENCE.fullmatch("".join(roles))
    )


def test_hirschberg_finds_lexicographically_smallest_min_cost_script():
    rng = random.Random(32)
    cases = [
        *product("suaoSUA-", repeat=2),
        *(rng.choices("suaoSUA-", k=3) for _ in range(15)),
    ]
    for kinds in cases:
        path = list(
            find_best_path([MOVES[kind] for kind in (*kinds, END)], START, START)
        )
        actual = sum(move.cost for move in path), "".join(move.order for move in path)
        assert actual == brute_force_min_edit_script(kinds), kinds


def random_chat(rng, size):
    roles = (
        ["user"] * 6 + ["assistant"] * 6 + ["system", "tool", "User", "agent", "", None]
    )

    def random_turn_text():
        ending = rng.choice([".", ".", ".", "!", "?\x0b ", "", ".\xa0"])
        return rng.choice(
            [f"line {rng.randrange(3 * size)}{ending}"] * 12 + [None, " \t"]
        )

    turn_numbers = [None, *range(-2, 2 * size)]
    return [
        (rng.choice(turn_numbers), rng.choice(roles), random_turn_text())
        for _ in range(size)
    ]


@pytest.mark.parametrize("stretch_turns", [1_024, 5])
def test_repairs_match_reference_regardless_of_chunk_size(spark, stretch_turns):
    rng = random.Random(33)
    chats = {conv_id: random_chat(rng, rng.randint(1, 14)) for conv_id in range(150)}
    chats |= {None: random_chat(rng, 110), 150: [(7, "user", "Again.")] * 30}
    rows = [(conv_id, *turn) for conv_id, turns in chats.items() for turn in turns]
    repaired_df = repair_conversations(
        table(spark, rng.sample(rows, len(rows))), stretch_turns
    )

    actual = {}
    ordered_rows = sorted(
        repaired_df.collect(), key=lambda row: (str(row.conv_id), row.stretch)
    )
    for conv_id, (*chunks,) in groupby(ordered_rows, lambda row: row.conv_id):
        assert (
            len(chunks)
            == chunks[0].stretches
            == -(-len(chats[conv_id]) // stretch_turns)
        )
        actual[conv_id] = (
            *(sum(chunk[name] for chunk in chunks) for name in COUNT_COLUMNS),
            "".join(chunk.audit for chunk in chunks),
            [(turn.role, turn.text) for chunk in chunks for turn in chunk.turns],
        )
    assert actual == {
        conv_id: reference_repair(
            [(turn, role or "", text or "") for turn, role, text in turns]
        )
        for conv_id, turns in chats.items()
    }


def test_repaired_turns_preserve_full_text_and_record_edits(spark):
    long_text = "word " * 500_000 + "end."
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", long_text),
        (1, 4, "user", "Yes"),
    ]
    rows += [(2, -(2**63), "assistant", "Hello."), (2, 2**63 - 1, "assistant", None)]
    repaired_df = repair_conversations(table(spark, rows))
    assert sorted_rows(repaired_df, "conv_id", *COUNT_COLUMNS, "audit") == [
        (1, 2, 0, 0, 1, 1, 3, "KKR"),
        (2, None, 1, 0, 0, 1, 5, "IKD"),
    ]
    assert sorted_rows(explode_repaired_turns(repaired_df).drop("stretch")) == [
        (1, 0, 0, "system", "Be brief.", "K"),
        (1, 1, 1, "user", long_text, "K"),
        (1, 2, 4, "assistant", "Yes", "R"),
        (2, 0, None, "user", "", "I"),
        (2, 1, -(2**63), "assistant", "Hello.", "K"),
    ]
    assert repair_conversations(table(spark, [])).isEmpty()
