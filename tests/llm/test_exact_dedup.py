"""Test Golomb coding and the fingerprint exchange used for exact deduplication."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scenecat.llm import exact_dedup, golomb
from scenecat.llm.exact_dedup import drop_duplicates, find_duplicates
from scenecat.session import materialize
from tests.builders import sorted_rows
from tests.llm.corpus import documents


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 2**62) | st.integers(0, 9), min_size=1))
def test_golomb_round_trip(values):
    assert golomb.decode(golomb.encode(np.sort(values))).tolist() == sorted(values)


def test_golomb_encoded_size_is_close_to_gap_entropy():
    values = np.sort(np.random.default_rng(1).integers(10_000 << 10, size=10_000))
    assert 8 * len(golomb.encode(values)) / len(values) < 10 + 1.6


@pytest.mark.parametrize("spare_bits", [0, 10])
def test_duplicate_groups_match_reference_despite_fingerprint_collisions(
    spark, configure, spare_bits
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "70"})
    rng = random.Random(2)
    texts = ["hot" if i % 3 == 0 else f"text {rng.randrange(900)}" for i in range(900)]
    ids_by_text = defaultdict(list)
    for doc_id, text in enumerate(texts):
        ids_by_text[text].append(doc_id)
    result_df = find_duplicates(documents(spark, enumerate(texts), 4), spare_bits)
    assert sorted_rows(result_df) == [
        (i, ids[-1], len(ids), i == ids[-1], hashlib.sha256(text.encode()).hexdigest())
        for i, text in enumerate(texts)
        for ids in [ids_by_text[text]]
    ]


@pytest.fixture
def shuffled_texts(monkeypatch):
    """Return a function that counts the texts shuffled for comparison in the last exchange."""
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(exact_dedup, "materialize", materialize_spy)
    return lambda: materialized_dfs[-1].where("text IS NOT NULL").count()


def test_unique_texts_skip_shuffle_and_hot_key_is_shuffled_once_per_batch(
    spark, shuffled_texts
):
    docs_df = spark.range(9_000, numPartitions=3).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'hot', string(id)) AS text"
    )
    assert find_duplicates(docs_df).where("kept").count() == 6_001
    assert shuffled_texts() < 30


def test_missing_bitmaps_fall_back_to_shuffle_with_same_result(
    spark, monkeypatch, shuffled_texts
):
    monkeypatch.setattr(exact_dedup, "_cleared", lambda *_: np.empty(0, np.int64))
    result_df = find_duplicates(documents(spark, enumerate("abca"), 1))
    assert sorted_rows(result_df, "doc_id", "keep_id") == [
        (0, 3),
        (1, 1),
        (2, 2),
        (3, 3),
    ]
    assert shuffled_texts() == 3


def test_handles_edge_case_rows(spark):
    long_text = "x" * 3_000_000
    rows = [
        (1, None),
        (2, ""),
        (3, "é"),
        (4, "e\u0301"),
        (5, "É"),
        (None, "é"),
        (None, "alone"),
    ]
    rows += [
        (6, "twice"),
        (6, "twice"),
        (7, long_text),
        (8, long_text),
        (9, long_text + " "),
    ]
    docs_df = documents(spark, rows)
    assert sorted_rows(find_duplicates(docs_df).drop("text_sha256")) == [
        (None, None, 1, True),
        (None, 3, 2, False),
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 2, True),
        (4, 4, 1, True),
        (5, 5, 1, True),
        *[(6, 6, 2, True)] * 2,
        (7, 8, 2, False),
        (8, 8, 2, True),
        (9, 9, 1, True),
    ]
    deduped_df = drop_duplicates(docs_df.dropna(subset="doc_id"))
    assert deduped_df.columns == docs_df.columns
    assert sorted_rows(deduped_df, "doc_id") == [
        (2,),
        (3,),
        (4,),
        (5,),
        (6,),
        (8,),
        (9,),
    ]
    assert find_duplicates(docs_df.limit(0)).isEmpty()


def test_rows_sharing_an_id_are_deduplicated_independently(spark):
    rows = [(1, "copied"), (1, "own"), (2, "copied"), (3, None), (3, None)]
    docs_df = documents(
        spark, [*rows, (None, "copied"), (None, "first"), (None, "second")]
    )
    deduped_df = drop_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert sorted_rows(deduped_df, "doc_id", "text") == [
        (None, "first"),
        (None, "second"),
        (1, "own"),
        (2, "copied"),
        (3, None),
    ]


def test_unique_texts_skip_shuffle_when_partitions_exceed_max_senders(
    spark, monkeypatch, workspace
):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(exact_dedup, "MAX_SENDERS", 3)
    monkeypatch.setattr(exact_dedup, "Workspace", lambda _: workspace)
    monkeypatch.setattr(exact_dedup, "materialize", materialize_spy)
    docs_df = spark.range(0, 6_000, 1, 60).selectExpr(
        "id AS doc_id", "string(id % 5900) AS text"
    )
    dropped_df = exact_dedup.find_duplicates(docs_df).where("NOT kept")
    assert sorted_rows(dropped_df, "doc_id", "keep_id") == [
        (n, n + 5_900) for n in range(100)
    ]
    bitmaps_df = spark.read.parquet(workspace.path("bitmaps"))
    assert sorted_rows(bitmaps_df.groupBy("sender").count()) == [
        (0, 16),
        (1, 16),
        (2, 16),
    ]
    assert materialized_dfs[0].where("text IS NOT NULL").count() < 230
