"""Test tokenization, the cutting-stock LP, and lossless round trips through packed sequences."""

import os
import random
from collections import Counter, defaultdict
from itertools import combinations, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from scenecat.llm import cutting_stock, packing, tokenizing
from tests.builders import sorted_rows
from tests.llm.corpus import documents, random_text


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], packing.DEFAULT_TOKENIZER))
    )


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_word_encoder_matches_tokenizer_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 2_000)
    encoder = tokenizing.WordEncoder(tokenizer.to_str())
    rng = random.Random(17)
    fragments = [
        *"    \n\n\t\x1c\x85\u00a0\u2003\u3000\0é😀'.<",
        "'s",
        "the",
        "12",
        "<|endoftext|>",
    ]
    for batch_size in [1, 1, 2, 300, 300, 300]:
        sizes = [rng.randrange(batch_size * 2) % 40 for _ in range(batch_size)]
        texts = ["".join(rng.choices(fragments, k=size)) for size in sizes]
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        actual = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
        assert actual == [encode_text(tokenizer, text) for text in texts]


def test_rejects_non_byte_level_tokenizer():
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    with pytest.raises(ValueError, match="byte-level"):
        tokenizing.validate_byte_level_tokenizer(tokenizer_json)


def optimal_padding(demand, capacity):
    """Return the optimal objective value of the linear program by enumerating its vertices."""
    lengths = np.array(list(demand))
    padding = cutting_stock.padding_by_fill(capacity)
    patterns = np.array(
        list(product(*(range(capacity // length + 1) for length in lengths)))
    )
    patterns = patterns[patterns @ lengths <= capacity]
    costs = []
    for basis in map(np.array, combinations(patterns, len(lengths))):
        if abs(np.linalg.det(basis)) > 1e-9:
            pattern_counts = np.linalg.solve(basis.T, list(demand.values()))
            costs += [padding[basis @ lengths] @ pattern_counts] * bool(
                pattern_counts.min() > -1e-9
            )
    return min(costs)


def test_column_generation_is_optimal_and_rounding_never_exceeds_demand():
    rng = random.Random(18)
    padding = cutting_stock.padding_by_fill(32)
    for _ in range(40):
        demand = {length: rng.randint(1, 60) for length in rng.sample(range(6, 30), 3)}
        solution = cutting_stock.solve_lp_relaxation(demand, 32)
        covered_demand = {
            length: sum(p[length] * count for p, count in solution) for length in demand
        }
        assert covered_demand == pytest.approx(demand)
        total_padding = sum(
            padding[cutting_stock.count_pattern_tokens(pattern)] * count
            for pattern, count in solution
        )
        assert total_padding == pytest.approx(optimal_padding(demand, 32), abs=0.05)
        rounded = cutting_stock.round_solution(solution, demand)
        assert all(
            sum(p[length] * n for p, n in rounded) <= demand[length]
            for length in demand
        )


def test_full_size_lp_solution_is_within_one_sequence_of_lower_bound():
    lengths = (
        np.random.default_rng(23).lognormal(6.4, 0.9, 200_000).astype(int) % 1_024 + 1
    )
    demand = Counter(lengths.tolist()) + Counter({1_023: 5_000})
    solution = cutting_stock.solve_lp_relaxation(demand, 1_024, tolerance=1_024)
    padding = cutting_stock.padding_by_fill(1_024)
    total_padding = sum(
        padding[cutting_stock.count_pattern_tokens(pattern)] * count
        for pattern, count in solution
    )
    # The capacity left by the longest chunks becomes padding unless the shortest chunks fill it.
    lower_bounds = np.cumsum(
        [slack * (demand[1_024 - slack] - demand[slack]) for slack in range(1, 512)]
    )
    assert 0 <= round(total_padding) - lower_bounds.max() < 1_024


def test_token_ids_round_trip_through_dense_contiguous_sequences(spark, tokenizer):
    rng = random.Random(19)
    texts = [
        None,
        "",
        random_text(rng, 60_000),
        *(random_text(rng, rng.randrange(90)) for _ in range(400)),
    ]
    docs_df = documents(spark, enumerate(texts))
    packed_df = packing.pack_documents(docs_df, capacity=128)
    sequences = (
        packing.assemble_sequences(packed_df, 128).orderBy("sequence_id").collect()
    )
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))

    restored_ids = defaultdict(list)
    token_counts = Counter()
    for chunk in packed_df.orderBy("doc_id", "start").collect():
        assert chunk.start == len(restored_ids[chunk.doc_id])
        ids = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")
        restored_ids[chunk.doc_id] += ids[
            chunk.offset : chunk.offset + chunk.length
        ].tolist()
    assert list(restored_ids.values()) == [
        [*encode_text(tokenizer, text), 0] for text in texts
    ]
    for sequence_id, offset, length in sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == token_counts[sequence_id] <= 128 - length
        token_counts[sequence_id] += length
    assert token_counts.total() / sum(len(row.ids) / 4 for row in sequences) > 0.999
    assert sorted_rows(
        packing.pack_documents(docs_df.repartition(5), capacity=128)
    ) == sorted_rows(packed_df)


def test_chunks_are_split_only_when_they_cannot_be_paired(spark):
    def pack(*lengths):
        texts = (" a" * (length - 1) for length in lengths)
        return packing.pack_documents(documents(spark, enumerate(texts)), capacity=100)

    paired_df = pack(*[60, 40] * 30)
    assert sorted_rows(paired_df.groupBy("sequence_id").sum("length")) == [
        (i, 100) for i in range(30)
    ]
    assert paired_df.count() == 60
    assert pack(*[60] * 30).select("sequence_id").distinct().count() == 18


def test_packs_documents_with_null_and_duplicate_ids(spark):
    docs_df = documents(spark, [(None, "a"), (1, "a b"), (1, "a b")])
    packed_df = packing.pack_documents(docs_df)
    assert sorted_rows(packed_df, "doc_id", "length", "doc_tokens") == [
        (None, 2, 2),
        (1, 3, 3),
        (1, 3, 3),
    ]
    assert packed_df.select("sequence_id", "offset").distinct().count() == 3
    assert packing.pack_documents(docs_df.limit(0)).isEmpty()
