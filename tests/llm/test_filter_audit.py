"""Test the filter audit against running every filter order, and test its counting Bloom filter."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from scenecat.llm import counting_bloom, filter_audit
from scenecat.llm.filter_audit import (
    audit_filter_orders,
    count_masks,
    flag_documents,
    quality_filters,
)
from tests.builders import sorted_rows
from tests.llm.corpus import with_conflicting_columns


def failed_filters(doc_id, text, rows):
    words = re.findall(r"[^ \t-\r]+", text)
    failed_by_filter = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": set(text) & set("#$%&*|"),
        "E": any(
            (t or "") == text and None not in (i, doc_id) and i < doc_id
            for i, t, _ in rows
        ),
    }
    return {letter for letter, failed in failed_by_filter.items() if failed}


def evaluate_all_filter_orders(rows, good_ids, toxic_ids):
    docs = [
        (source or "", i, failed_filters(i, text or "", rows))
        for i, text, source in rows
    ]
    report, shapley = [], Counter()
    for source in {doc[0] for doc in docs}:
        source_docs = [doc[1:] for doc in docs if doc[0] == source]
        for order in map("".join, permutations("ABCDE")):
            remaining = source_docs
            for step, letter in enumerate(order, start=1):
                removed = [i for i, failed in remaining if letter in failed]
                remaining = [doc for doc in remaining if letter not in doc[1]]
                redundant = sum(letter in failed for _, failed in source_docs) - len(
                    removed
                )
                unique = sum(failed == {letter} for _, failed in source_docs)
                removed_by_label = (
                    sum(i in label_ids for i in removed)
                    for label_ids in (good_ids, toxic_ids)
                )
                counts = (
                    len(remaining),
                    len(removed),
                    redundant,
                    unique,
                    *removed_by_label,
                )
                report.append((source, order, step, *counts))
                shapley[source, letter] += len(removed)
    return sorted((*row, shapley[row[0], row[1][row[2] - 1]]) for row in report)


def tables(spark, rows, labels=()):
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    labels = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    return with_conflicting_columns(docs_df.coalesce(3)), labels.coalesce(1)


def numbered_words(count, distinct=None):
    return " ".join(f"w{i % (distinct or count)}" for i in range(count))


def test_audit_matches_running_filters_in_every_order(spark, monkeypatch):
    monkeypatch.setattr(counting_bloom, "BLOCKS_PER_OWNER", 4)
    monkeypatch.setattr(counting_bloom, "PARTITIONS_PER_FOLDER", 2)
    rng = random.Random(30)
    texts = [
        numbered_words(49),
        numbered_words(50),
        numbered_words(100, 64),
        numbered_words(100, 65),
        None,
        "",
        " \x0b",
    ]
    texts += [
        "A" + "😀" * 19,
        "A" + "😀" * 18,
        "É" * 9,
        numbered_words(60).replace(" ", "\xa0"),
    ]
    texts += [
        f"{numbered_words(rng.randint(40, 90), 45)} {rng.choice('#|.x')}"
        for _ in range(40)
    ]
    texts += [numbered_words(70).upper(), numbered_words(300_000)]
    sources = ["web", "books", None, ""]
    rows = [
        (i, text, rng.choice(sources))
        for i, text in enumerate(texts + rng.sample(texts, 25))
    ]
    rows += [
        (None, texts[1], "web"),
        *[(-1, numbered_words(51), "web")] * 2,
        (None, "alone", "web"),
    ]
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(60)] + [
        (1, 1, None),
        (None, 1, 1),
    ]

    docs_df, labels_df = tables(spark, rows, labels)
    audit_df = audit_filter_orders(
        count_masks(flag_documents(docs_df, quality_filters()), labels_df), "ABCDE"
    )
    assert sorted_rows(audit_df) == evaluate_all_filter_orders(
        rows, range(1, 60, 2), range(0, 60, 5)
    )


def test_fingerprint_collisions_and_saturated_counters_do_not_flag_unique_texts(
    spark, monkeypatch
):
    monkeypatch.setattr(filter_audit, "_fingerprint", lambda: xxhash64("text") % 2)
    docs_df, _ = tables(spark, [(i, text, "web") for i, text in enumerate("abcdebfa")])
    flags_df = flag_documents(docs_df, {}, counters_per_text=0.01)
    assert sorted_rows(flags_df, "doc_id", "mask") == [
        (i, int(i in (5, 7))) for i in range(8)
    ]


def test_duplicate_candidates_include_all_duplicates_regardless_of_partitioning(spark):
    def make_docs_df(num_partitions):
        ids_df = spark.range(9_000, numPartitions=num_partitions)
        return ids_df.selectExpr(
            "id AS doc_id", "if(id % 3 = 0, 'hot', string(id)) AS text"
        )

    flags_df = make_docs_df(3).selectExpr(
        "xxhash64(text) AS fingerprint", "spark_partition_id() AS origin"
    )
    aligned_counts, repartitioned_counts = (
        Counter(
            row.text
            for row in filter_audit.find_duplicate_candidates(
                make_docs_df(n), flags_df, 16
            ).collect()
        )
        for n in (3, 2)
    )
    assert aligned_counts["hot"] == repartitioned_counts["hot"] == 3_000
    assert len(aligned_counts) < 0.02 * 6_000 < len(repartitioned_counts)


def test_merged_counters_saturate_at_two():
    rng = np.random.default_rng(31)
    block_ids = rng.integers(12, size=700)
    counter_ids = rng.integers(63, size=700)
    merged = counting_bloom.merge_counters(
        block_ids, 1 << counter_ids, np.zeros(700, np.int64)
    )
    counts = Counter(zip(block_ids, counter_ids))
    for block_id, seen_once, seen_twice in zip(*merged):
        actual = [(seen_once >> bit & 1) + (seen_twice >> bit & 1) for bit in range(63)]
        assert actual == [min(counts[block_id, bit], 2) for bit in range(63)]


def test_empty_input_returns_no_rows_and_duplicate_filter_letters_raise(spark):
    docs_df, labels_df = tables(spark, [])
    counts_df = count_masks(flag_documents(docs_df, quality_filters()), labels_df)
    assert audit_filter_orders(counts_df, "ABCDE").isEmpty()
    with pytest.raises(ValueError, match="letter of its own"):
        audit_filter_orders(counts_df, "AA")
