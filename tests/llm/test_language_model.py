"""Test word counts against an in-memory reference, and the MaxEnt model on held-out texts."""

import math
import random
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from scenecat.llm import language_model, maxent, weight_blocks
from scenecat.llm.language_model import LanguageModel
from scenecat.llm.maxent import MaxEnt
from scenecat.llm.weight_blocks import WeightBlocks
from scenecat.llm.word_classes import Priors, choices
from tests.builders import sorted_rows
from tests.llm.corpus import documents, random_text

# An out-of-vocabulary rank for the small vocabularies used below.
UNSEEN_WORD_ID = 16_383


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def collect_weights(model):
    return [
        model.weights.block(block_id).weights for block_id in range(model.weights.count)
    ]


def make_patterned_text(rng, num_phrases):
    """Generate text where ``aN`` predicts ``bN`` two tokens later, and ``bN`` predicts ``cN``."""
    samples = ((rng.randrange(20), rng.randrange(300)) for _ in range(num_phrases))
    return " ".join(f"a{key} filler{filler} b{key} c{key}" for key, filler in samples)


def test_counts_and_base_scores_are_exact_including_rare_words(spark):
    rng = random.Random(12)
    train_rows = [(i, random_text(rng, 80)) for i in range(30)] + [
        (30, None),
        *[(None, "É Twice")] * 2,
    ]
    rows = [
        *train_rows,
        (31, ""),
        (32, "é TWICE\x0bunseen"),
        (33, random_text(rng, 100_000)),
    ]
    counts = Counter(token for _, text in train_rows for token in tokens(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)

    model = LanguageModel.fit(documents(spark, train_rows), rounds=1, common_words=25)
    scored_rows = sorted_rows(model.score(documents(spark, rows)))
    for (doc_id, *metrics, score), (_, text) in zip(
        scored_rows,
        sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0)),
        strict=True,
    ):
        token_counts = [counts[token] for token in tokens(text)]
        base_score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        expected = [
            len(token_counts),
            np.count_nonzero(token_counts),
            counts.total(),
            base_score,
        ]
        assert metrics == pytest.approx(expected, rel=1e-9), doc_id
        assert -math.inf < score < 0


@pytest.mark.parametrize("blocks", [1, 3])
def test_context_improves_held_out_likelihood_regardless_of_partitioning(
    spark, monkeypatch, blocks
):
    monkeypatch.setattr(weight_blocks, "_WEIGHTS_PER_ROOT", 14_000 * blocks)
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 25_000)
    rng = random.Random(13)
    train_df = documents(spark, [(i, make_patterned_text(rng, 50)) for i in range(400)])
    text = make_patterned_text(rng, 100)
    shuffled_text = " ".join(rng.sample(text.split(), 400))
    corrupted_text = " ".join(
        "a0" if word.startswith("a") else word for word in text.split()
    )
    model = LanguageModel.fit(train_df, rounds=2)
    scored_df = model.score(
        documents(spark, enumerate([text, shuffled_text, corrupted_text]))
    )
    original, shuffled, corrupted = scored_df.orderBy("doc_id").collect()
    assert model.weights.count == blocks
    assert original.base_score == pytest.approx(shuffled.base_score)
    assert original.score > original.base_score + 200
    assert original.score > corrupted.score + 50 > shuffled.score
    refit_model = LanguageModel.fit(train_df.repartition(3), rounds=2)
    assert np.array_equal(collect_weights(model), collect_weights(refit_model))


def make_frequent_word_texts(num_words, frequency):
    """Return texts with ``num_words`` words that outrank any seen under ``frequency`` times."""
    return [" ".join(f"w{i}" for i in range(num_words))] * frequency


def score_texts(spark, model, texts):
    scored_df = model.score(documents(spark, enumerate(texts)))
    return np.array([score for _, score in sorted_rows(scored_df, "doc_id", "score")])


@pytest.mark.parametrize("common_words", [1 << 18, 1_200])
def test_context_word_of_any_rank_predicts_two_and_three_tokens_ahead(
    spark, common_words
):
    def make_phrases(shift):
        gaps = {"near": "of", "far": "of the"}
        return [
            f"{k}{(i + shift) % 8} {gap} b{i % 2}"
            for k, gap in gaps.items()
            for i in range(8)
        ]

    train_df = documents(
        spark, enumerate(make_frequent_word_texts(1_100, 50) + make_phrases(0) * 40)
    )
    # These words fill the smaller vocabulary, so it excludes the predictive context words.
    train_df = train_df.union(
        documents(spark, enumerate(make_frequent_word_texts(1_300, 45)))
    )
    model = LanguageModel.fit(train_df, rounds=1, common_words=common_words)
    correct_scores, swapped_scores = score_texts(
        spark, model, make_phrases(0) + make_phrases(1)
    ).reshape(2, 2, 8)
    # Both sets have the same words and bigrams, so only longer context can separate their means.
    assert (correct_scores - swapped_scores).mean(axis=1).min() > 0.2


@pytest.mark.parametrize("common_words", [1 << 18, 25])
def test_learns_rare_word_phrases_regardless_of_partitioning(spark, common_words):
    def make_phrases(shift):
        return [f"first{(i + shift) % 8} second{i}" for i in range(8)]

    train_df = documents(
        spark, enumerate(make_frequent_word_texts(17_000, 41) + make_phrases(0) * 40)
    )
    model = LanguageModel.fit(train_df, rounds=1, common_words=common_words)
    correct_scores, swapped_scores = score_texts(
        spark, model, make_phrases(0) + make_phrases(1)
    ).reshape(2, -1)
    assert (correct_scores - swapped_scores).mean() > 0.2
    refit_model = LanguageModel.fit(
        train_df.repartition(3), rounds=1, common_words=common_words
    )
    assert np.array_equal(collect_weights(model), collect_weights(refit_model))


def test_long_and_rare_words_get_unique_ranks(spark):
    texts = [f"a a a b b c c d {'long' * 20} " * 2, "long" * 20, "e"]
    model = LanguageModel.fit(
        documents(spark, enumerate(texts)), rounds=1, common_words=2
    )
    assert model.lexicon.words.to_pylist() == ["", "a", "b"]
    assert sorted_rows(model.rare, "rank", "word") == [
        (3, "c"),
        (4, "long" * 20),
        (5, "d"),
        (6, "e"),
    ]


def test_probabilities_sum_to_one_for_large_vocabulary():
    rng = np.random.default_rng(16)
    repeats = np.array([1, 700, 15_000, 77, 400_000, 20_001])
    probabilities = 0.15 / repeats
    model = MaxEnt.unigram(probabilities, repeats=repeats)
    model = replace(
        model, weights=rng.normal(size=model.weights.shape).astype(np.float32)
    )
    unigrams = np.append(np.repeat(probabilities, repeats), 0.1)
    gains = model.gains(
        np.arange(len(unigrams)), np.tile([[7], [-300], [90_000]], len(unigrams))
    )
    assert unigrams @ 10**gains == pytest.approx(1, abs=1e-4)
    assert len(np.unique(gains[-100:])) == 100


def test_weight_table_grows_with_training_token_count():
    block_counts = [
        WeightBlocks.untrained(None, 10**power).count for power in (6, 7, 8, 9)
    ]
    assert block_counts == sorted(set(block_counts))


def test_conditional_probabilities_sum_to_one():
    rng = np.random.default_rng(14)
    unigrams = 0.9 * rng.dirichlet(np.ones(700))
    model = MaxEnt.unigram(unigrams)
    model = replace(
        model, weights=rng.normal(size=model.weights.shape).astype(np.float32)
    )
    texts = np.array(
        [[7, 300, 5, outcome, 0] for outcome in [*range(700), UNSEEN_WORD_ID]], np.int16
    )
    gains = model.gains(texts.ravel()).reshape(texts.shape)
    assert np.append(unigrams, 0.1) @ 10 ** gains[:, 3] == pytest.approx(1, abs=1e-4)
    assert np.ptp(gains[:, :3], axis=0) == pytest.approx(0, abs=1e-6)


def test_gains_match_reference_hierarchical_softmax():
    rng = np.random.default_rng(18)
    unigrams = rng.dirichlet(np.ones(3_000))
    model = MaxEnt.unigram(unigrams[:-1])
    model = replace(
        model, weights=rng.normal(size=model.weights.shape).astype(np.float32)
    )
    prior_masses = defaultdict(Counter)
    for word, node, branch in zip(*choices(np.arange(3_000))):
        prior_masses[node][branch] += unigrams[word]

    text = np.append(rng.integers(1, 3_000, 40), 0)
    (_, rows, _, _), expected = next(
        model._batches(text, maxent.build_histories(text))
    ), np.zeros(41)
    for feature_rows, position, node, branch in zip(rows.T, *choices(text)):
        odds = {
            b: p * math.exp(sum(model.weights[feature_rows + b]))
            for b, p in prior_masses[node].items()
        }
        expected[position] += math.log10(odds[branch] / sum(odds.values()))
    assert np.log10(unigrams[text]) + model.gains(text) == pytest.approx(
        expected, abs=1e-4
    )


def test_gains_are_independent_of_batching_when_texts_share_contexts(monkeypatch):
    rng = np.random.default_rng(15)
    model = MaxEnt.unigram(0.9 * rng.dirichlet(np.ones(2_000)))
    model = replace(
        model, weights=rng.normal(size=model.weights.shape).astype(np.float32)
    )
    ranks = [1, 2, 255, 256, 1_023, 1_024, UNSEEN_WORD_ID]
    texts = [np.append(rng.choice(ranks, size), 0) for size in (0, 1, 2, 50, 3_000)]
    per_text_gains = np.concatenate([model.gains(text) for text in texts])
    for batch_tokens in (1, 97, 4_096):
        monkeypatch.setattr(maxent, "_BATCH_TOKENS", batch_tokens)
        assert model.gains(np.concatenate(texts)) == pytest.approx(
            per_text_gains, abs=1e-5
        )


def test_untrained_model_scores_zero_and_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [(1, "a b"), (2, None)])
    model = LanguageModel.fit(docs_df.limit(0), rounds=1)
    assert np.array(sorted_rows(model.score(docs_df))) == pytest.approx(
        np.array([(1, 3, 0, 0, 0, 0), (2, 1, 0, 0, 0, 0)]), abs=1e-6
    )
    assert model.score(docs_df.limit(0)).isEmpty()


def test_tree_lookups_are_per_class_not_per_token(monkeypatch):
    rng = np.random.default_rng(19)
    model = MaxEnt.unigram(0.9 * rng.dirichlet(np.ones(3_000)))
    text = np.append(rng.integers(1, 3_000, 50_000), 0)
    lookups, original_rows = [], Priors.rows
    monkeypatch.setattr(
        Priors,
        "rows",
        lambda self, nodes: lookups.extend(nodes) or original_rows(self, nodes),
    )
    model.gains(text)
    model.learn(text, maxent.build_histories(text), 0.15, 0)
    assert 0 < len(lookups) < 500


def test_batches_contain_tree_paths_for_words_at_every_depth():
    repeats = np.array([1, 700, 15_000, 400_000, 2_000_000_000])
    model = MaxEnt.unigram(0.15 / repeats, repeats=repeats)
    ranks = np.append(
        np.arange(2_000), np.geomspace(2_000, repeats.sum(), 2_000).astype(int)
    )
    ranks = np.random.default_rng(20).permutation(ranks)
    positions, _, prior_rows, branches = next(
        model._batches(ranks, maxent.build_histories(ranks))
    )
    expected_positions, nodes, expected_branches = choices(ranks)
    assert np.array_equal(
        [positions, prior_rows, branches],
        [expected_positions, model.priors.rows(nodes), expected_branches],
    )


def make_near_identical_words():
    """Return synthetic words that differ only in length or last character (including NUL)."""
    return ["a" * length + last_char for length in range(26) for last_char in "ab\0é"]


def test_encoding_is_exact_and_does_not_rehash_vocabulary_per_batch(monkeypatch):
    vocab_words = [
        "",
        *make_near_identical_words()[::3],
        *(f"w{i}" for i in range(5_000)),
    ]
    vocabulary = language_model._Vocabulary(
        pa.array(vocab_words), np.ones(len(vocab_words)), 0, len(vocab_words)
    )
    hashed_sizes, original_index_in = [], pc.index_in
    monkeypatch.setattr(
        pc,
        "index_in",
        lambda a, b: hashed_sizes.append(len(b)) or original_index_in(a, b),
    )
    words = [*make_near_identical_words(), *(f"w{i}" for i in range(6_000))]
    ranks = {word: rank for rank, word in enumerate(vocab_words)}
    encoded = vocabulary.encode(
        pa.record_batch({"text": [None, " ".join(words)]})
    ).to_pylist()
    assert encoded[0] == {"tokens": [0], "rare": []}
    assert [max(t, -1) for t in encoded[1]["tokens"]] == [
        ranks.get(w, -1) for w in [*words, ""]
    ]
    assert encoded[1]["rare"] == [word for word in words if word not in ranks]
    assert sum(hashed_sizes) < len(vocab_words) / 2


def test_near_identical_words_are_counted_separately():
    words = [
        word
        for frequency, word in enumerate(make_near_identical_words(), 1)
        for _ in range(frequency)
    ]
    batches = [
        pa.record_batch({"text": [text, None]}) for text in (" ".join(words), "")
    ]
    counts = Counter()
    for row in pa.Table.from_batches(language_model._count_words(batches)).to_pylist():
        counts[row["word"]] += row["count"]
    assert counts == Counter([*words, *[""] * 4])


def test_large_rare_word_table_falls_back_to_sort_merge_join_with_same_scores(
    spark, monkeypatch, plan_of
):
    rng = random.Random(21)
    texts = [random_text(rng, 80) for _ in range(20)]
    docs_df = documents(spark, enumerate(texts))
    model = LanguageModel.fit(docs_df, rounds=1, common_words=25)
    hash_join_scores = score_texts(spark, model, texts)
    assert "ShuffledHashJoin [word" in plan_of(model.score(docs_df))
    monkeypatch.setattr(language_model, "_MAX_HASHED_BYTES", 1)
    assert "SortMergeJoin [word" in plan_of(model.score(docs_df))
    assert score_texts(spark, model, texts) == pytest.approx(
        hash_join_scores, rel=1e-12
    )
