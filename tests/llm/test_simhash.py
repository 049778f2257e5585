"""Tests for SimHash fingerprints and near-duplicate clustering against brute-force references."""

import random

import numpy as np
import pytest
import xxhash

from scenecat.llm import simhash
from tests.builders import sorted_rows, values_of
from tests.llm.corpus import documents, random_text


def signed(bits):
    return bits - (bits >> 63 << 64)


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return signed(
        sum(1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes))
    )


def reference_components(fingerprints, max_distance):
    codes = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(codes[:, None] ^ codes) <= max_distance
    labels = np.arange(len(fingerprints))
    previous = None
    while not np.array_equal(labels, previous):
        labels, previous = (
            np.where(adjacency, labels, len(fingerprints)).min(axis=1),
            labels,
        )
    return labels.tolist()


def flip_random_bits(rng, bits, count, positions=range(64)):
    return bits ^ sum(1 << bit for bit in rng.sample(positions, count))


def test_fingerprints_match_reference_implementation(spark):
    rng = random.Random(3)
    texts = [
        None,
        "",
        " \n\t",
        "one",
        "A b\x0bC",
        "a b c d e",
        "É é\u00a0x y z",
        "la " * 50,
    ]
    texts += [random_text(rng, size) for size in (4, 6, 300, 70_000)]
    fingerprints_df = documents(spark, enumerate(texts)).select(
        "doc_id", simhash.fingerprint("text")
    )
    assert sorted(map(tuple, fingerprints_df.collect())) == list(
        enumerate(map(plain_fingerprint, texts))
    )


@pytest.mark.parametrize(
    ("max_distance", "cell_points"), [(4, 2048), (4, 16), (1, 2048)]
)
def test_components_match_all_pairs_reference(
    spark, configure, max_distance, cell_points
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})
    rng = random.Random(4)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))]
    for _ in range(500):
        fingerprints.append(
            flip_random_bits(
                rng, rng.choice(fingerprints), rng.randint(0, max_distance + 2)
            )
        )
    fingerprints += [
        flip_random_bits(rng, fingerprints[2], rng.randint(0, 9), range(0, 64, 3))
        for _ in range(300)
    ]
    df = spark.createDataFrame(
        enumerate(map(signed, fingerprints)), ["doc_id", "fingerprint"]
    )
    components_df = simhash.label_components(df.coalesce(2), max_distance, cell_points)
    expected = reference_components(fingerprints, max_distance)
    assert sorted_rows(components_df, "doc_id", "component_id") == list(
        enumerate(expected)
    )


@pytest.mark.parametrize("points", [10, 10**8, 10**11])
def test_near_duplicates_share_a_grid_cell_at_any_corpus_size(points):
    rng = random.Random(5)
    grid_masks = simhash._build_grid_masks(points, 4)
    for _ in range(300):
        flipped_bits = flip_random_bits(rng, 0, 4)
        assert any(flipped_bits & mask == 0 for mask in grid_masks)


def test_handles_null_blank_and_duplicate_rows(spark):
    text = random_text(random.Random(6), 3_000)
    rows = [(5, None), (4, ""), (None, " "), (3, text), (2, f"{text.upper()} more")]
    docs = documents(spark, [*rows, (1, "twice"), (1, "twice")])
    assert sorted_rows(
        simhash.find_near_duplicates(docs), "doc_id", "component_id"
    ) == [(None, 4), (1, 1), (1, 1), (2, 2), (3, 2), (4, 4), (5, 4)]
    assert values_of(simhash.drop_near_duplicates(docs), "doc_id") == [1, 2, 4]
    assert simhash.find_near_duplicates(docs.limit(0)).isEmpty()


def test_keeps_one_row_per_component_when_ids_are_not_unique(spark):
    rows = [(1, "copied"), (2, "Copied"), (2, "own"), (3, "tied"), (3, "TIED")]
    docs = documents(
        spark, [*rows, (None, "COPIED"), (None, "first"), (None, "second")]
    )
    assert sorted_rows(simhash.drop_near_duplicates(docs), "doc_id", "text") == [
        (None, "first"),
        (None, "second"),
        (1, "copied"),
        (2, "own"),
        (3, "TIED"),
    ]
