"""Test spaced-seed matching against brute-force alignment of every item at every offset."""

import random
from itertools import combinations

import pytest

from scenecat.llm import decontamination
from scenecat.llm.decontamination import SEED_MASKS
from scenecat.operators import skew
from tests.builders import sorted_rows, values_of
from tests.llm.corpus import with_conflicting_columns, documents, random_text, words

MAX_MISMATCHES_BY_WINDOW = {8: 0, 9: 0, 10: 1, 11: 1, 12: 1, 13: 2, 14: 2, 15: 2, 16: 3}


def make_benchmark_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "item_id bigint, text string").coalesce(1)
    )


def has_dense_window(matches):
    window = min(len(matches), 16)
    mismatch_counts = (
        matches[i : i + window].count(False) for i in range(len(matches) - window + 1)
    )
    return min(mismatch_counts) <= MAX_MISMATCHES_BY_WINDOW.get(window, 0)


def has_seed(matches):
    return any(
        all(matches[start + i] for i, bit in enumerate(mask) if bit == "1")
        for mask in SEED_MASKS
        for start in range(len(matches) - len(mask) + 1)
    )


def brute_force_overlaps(docs, items):
    expected = []
    for doc_id, doc in enumerate(docs):
        word_by_position = dict(enumerate(doc))
        for item_id, item in enumerate(items):
            for offset in range(-len(item), len(doc)):
                matches = [
                    word_by_position.get(offset + i) == word
                    for i, word in enumerate(item)
                ]
                has_broad_overlap = sum(matches) >= max(13, len(item) / 2) and has_seed(
                    matches
                )
                if has_broad_overlap or has_dense_window(matches):
                    first_match = offset + matches.index(True)
                    expected.append(
                        (doc_id, item_id, first_match, sum(matches), len(item))
                    )
    return expected


def collect_overlaps(spark, docs, items):
    overlaps_df = decontamination.find_overlaps(
        documents(spark, enumerate(map(" ".join, docs))),
        make_benchmark_df(spark, enumerate(map(" ".join, items))),
    )
    return sorted_rows(overlaps_df)


@pytest.mark.parametrize(("window", "changes"), MAX_MISMATCHES_BY_WINDOW.items())
def test_seed_masks_match_under_all_allowed_substitutions(window, changes):
    for mismatch_positions in combinations(range(window), changes):
        assert has_seed([i not in mismatch_positions for i in range(window)])


@pytest.mark.parametrize("broadcast_bytes", [skew.MAX_BROADCAST_BYTES, 0])
def test_overlaps_match_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(20)
    items = [words(rng, size) for size in (3, 5, 7, 8, 10, 13, 15, 16, 30, 60)]
    docs = []
    for _ in range(150):
        noise_rate = rng.choice((0, 0.1, 0.2, 0.4))
        noisy_copy = [
            word if rng.random() >= noise_rate else "other"
            for word in rng.choice(items)
        ]
        prefix = words(rng, rng.choice((0, 9)))
        docs.append(
            prefix
            + noisy_copy[rng.choice((0, 0, 1, 20)) :]
            + words(rng, rng.randrange(4))
        )

    expected = brute_force_overlaps(docs, items)
    assert collect_overlaps(spark, docs, items) == expected
    assert 30 < len(expected) < 120 and {3, 5, 7} < {
        overlap[-1] for overlap in expected
    }


def test_handles_edge_case_rows(spark):
    rng = random.Random(21)
    passage = words(rng, 20)
    item = " ".join(passage)
    uppercase_variant = "!!\n".join(passage).upper()
    benchmark_df = make_benchmark_df(
        spark, [(7, item), (7, item), (3, item), (None, None), (9, "")]
    )
    rows = [
        (1, None),
        (2, ""),
        (3, " ".join(passage[:10])),
        (4, " ".join(passage[10:])),
    ]
    rows += [
        (5, uppercase_variant),
        (5, uppercase_variant),
        (6, f"{random_text(rng, 200_000)} {item}"),
        (None, item),
    ]
    docs_df = documents(spark, rows, 1)
    assert sorted_rows(decontamination.report_contamination(docs_df, benchmark_df)) == [
        (None, True, 2, 3, 20),
        *[(doc_id, False, 0, None, 0) for doc_id in (1, 2, 3, 4)],
        *[(doc_id, True, 2, 3, 20) for doc_id in (5, 5, 6)],
    ]
    clean_df = decontamination.drop_contaminated(docs_df, benchmark_df)
    assert (clean_df.columns, values_of(clean_df, "doc_id")) == (
        docs_df.columns,
        [1, 2, 3, 4],
    )
    assert decontamination.drop_contaminated(
        docs_df, benchmark_df.limit(0)
    ).count() == len(rows)
    assert decontamination.report_contamination(
        docs_df.limit(0), benchmark_df
    ).isEmpty()


def test_keeps_clean_row_that_shares_id_with_contaminated_row(spark):
    item = random_text(random.Random(22), 20)
    docs_df = documents(
        spark, [(1, item), (1, "clean"), (None, item), (None, "fine"), (None, None)]
    )
    clean_df = decontamination.drop_contaminated(
        docs_df, make_benchmark_df(spark, [(7, item)])
    )
    assert sorted_rows(clean_df, "doc_id", "text") == [
        (None, None),
        (None, "fine"),
        (1, "clean"),
    ]


def test_overlaps_match_brute_force_for_repetitive_text_and_window_boundaries(spark):
    rng = random.Random(23)
    items = [words(rng, 64), words(rng, 65), ["la"] * 20, ["tic", "tac", "toe"] * 8]
    docs = [
        words(rng, offset) + item
        for offset in (63, 64, 127, 255, 256)
        for item in items[:2]
    ]
    docs += [words(rng, offset) + items[0][-16:] for offset in (0, 47, 48, 111, 112)]
    docs += [["la"] * 150 + ["di"] + ["la"] * 30, ["tac", "toe", "tic"] * 60]
    assert collect_overlaps(spark, docs, items) == sorted(
        set(brute_force_overlaps(docs, items))
    )


def test_seed_match_count_is_linear_in_repetitive_text_length(spark):
    def make_seeds_df(id_col, size):
        text_df = spark.createDataFrame([(1, "la " * size)], "id bigint, text string")
        return decontamination._extract_seeds(text_df, id_col).selectExpr(
            id_col, "inline(seeds)"
        )

    matches_df = decontamination._find_first_seed_matches(
        make_seeds_df("doc", 50_000), make_seeds_df("item", 2_000)
    )
    assert 50_000 < matches_df.count() <= len(SEED_MASKS) * 52_000
