"""Tests for the FTRL toxicity classifier on held-out texts. The insults are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from scenecat.llm import toxicity
from scenecat.llm.toxicity import Ftrl, ToxicityModel, drop_toxic
from tests.builders import sorted_rows
from tests.llm.corpus import documents, random_text, words

INSULTS = ("grobnik", "SNARFLE!!", "vile toad", "you {} worm")


def make_text(rng, toxic):
    """Generate text in which each word of the multi-word insults also appears alone as non-toxic."""
    distractors = ("worm", "toad", "you", "vile")
    parts = [f"{random_text(rng, rng.randint(5, 30))} {word}" for word in distractors]
    if toxic:
        parts.insert(rng.randrange(4), rng.choice(INSULTS).format(*words(rng, 1)))
    return " ".join(parts)


def make_training_tables(spark, count):
    rng = random.Random(10)
    toxic_flags = [int(rng.random() < 0.2) for _ in range(count)]
    docs = [(i, make_text(rng, flag)) for i, flag in enumerate(toxic_flags)]
    docs += [(None, "grobnik"), (-1, None), (-2, "unlabelled"), docs[0]]
    labels = [*enumerate(toxic_flags), (None, 0), (-1, 0), (-2, None), (-3, 1)]
    return documents(spark, docs), spark.createDataFrame(
        labels, "doc_id bigint, toxic int"
    )


def score_texts(spark, model, texts):
    scored = documents(spark, enumerate(texts)).select("doc_id", model.score("text"))
    return [score for _, score in sorted(scored.collect())]


@pytest.mark.parametrize("shard_texts", [toxicity.SHARD_TEXTS, 400])
def test_learns_sparse_unigram_bigram_and_skip_gram_features(
    spark, monkeypatch, shard_texts
):
    monkeypatch.setattr(toxicity, "SHARD_TEXTS", shard_texts)
    model = ToxicityModel.fit(*make_training_tables(spark, 1_200))
    rng = random.Random(11)
    toxic_flags = [i % 2 == 1 for i in range(300)]
    scores = score_texts(spark, model, [make_text(rng, flag) for flag in toxic_flags])
    assert (
        np.mean([(score >= 0.7) == flag for score, flag in zip(scores, toxic_flags)])
        >= 0.98
    )
    assert len(model.features) < 500


def test_insult_seen_at_most_once_per_shard_gets_full_weight(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SHARD_TEXTS", 50)
    rng = random.Random(17)
    candidates = documents(
        spark, [(i, f"{random_text(rng, 8)} zorblat") for i in range(100)]
    )
    text_by_shard = dict(
        candidates.selectExpr("pmod(xxhash64(text, 1), 8)", "text").collect()
    )
    examples = [(text, 1) for text in text_by_shard.values()]
    examples += [(f"{random_text(rng, 8)} grobnik", 1) for _ in range(72)]
    examples += [(random_text(rng, 9), 0) for _ in range(320)]
    texts, toxic_flags = zip(*examples)
    labels = spark.createDataFrame(
        [*enumerate(toxic_flags)], "doc_id bigint, toxic int"
    )
    model = ToxicityModel.fit(documents(spark, enumerate(texts)), labels)
    toxic_score, benign_score = score_texts(
        spark, model, ["what a zorblat", "what a day"]
    )
    assert benign_score < 0.3 and toxic_score >= 0.7


def test_model_is_independent_of_partitioning_and_does_not_truncate_texts(spark):
    docs, labels = make_training_tables(spark, 300)
    model, repartitioned_model = (
        ToxicityModel.fit(df, labels) for df in (docs, docs.repartition(5))
    )
    assert (model.weights.tolist(), model.bias) == (
        repartitioned_model.weights.tolist(),
        repartitioned_model.bias,
    )

    long_text = "harmless " * 300_000
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, long_text + "Grobnik"),
        *[(None, "fine")] * 2,
    ]
    edge_cases_df = documents(spark, rows)
    filtered_df = drop_toxic(edge_cases_df, model, 0.7)
    assert filtered_df.columns == edge_cases_df.columns
    assert sorted_rows(filtered_df, "doc_id") == [(None,), (None,), (1,), (2,), (3,)]


def test_fit_handles_empty_and_single_class_training_data(spark):
    docs, labels = make_training_tables(spark, 30)
    assert score_texts(
        spark, ToxicityModel.fit(docs.limit(0), labels), [None, "grobnik"]
    ) == [0.5, 0.5]
    negative_only_model = ToxicityModel.fit(docs, labels.where("doc_id = -1"))
    assert score_texts(spark, negative_only_model, ["grobnik"])[0] < 0.5
    assert score_texts(spark, negative_only_model, []) == []


def test_two_ftrl_steps_match_published_update_rule():
    ftrl = Ftrl(alpha=1, beta=1, l1=0.1, l2=0, epochs=2)
    first_weight = (0.5 - 0.1) / (1 + 0.5)
    gradient = 1 / (1 + math.exp(-first_weight)) - 1
    norm = math.hypot(0.5, gradient)
    z = -0.5 + gradient - (norm - 0.5) * first_weight
    weights = ftrl.fit([np.array([0, 1])], np.array([1]), np.array([1, 0.01]))
    assert weights.tolist() == pytest.approx([(-z - 0.1) / (1 + norm), 0])


def test_ftrl_matches_dict_based_reference():
    rng = np.random.default_rng(19)
    rows = [rng.choice(30, 6, replace=False) for _ in range(80)]
    labels = np.array([0 in row for row in rows], int)
    values = rng.random(30)
    ftrl = Ftrl()
    z, grad_sq_sums = Counter(), Counter()

    def weight(j):
        soft_thresholded = math.copysign(max(abs(z[j]) - ftrl.l1, 0), -z[j])
        return soft_thresholded / (
            (ftrl.beta + math.sqrt(grad_sq_sums[j])) / ftrl.alpha + ftrl.l2
        )

    shuffle_rng = np.random.default_rng(0)
    for row in np.concatenate(
        [shuffle_rng.permutation(80) for _ in range(ftrl.epochs)]
    ):
        error = (
            1 / (1 + math.exp(-sum(weight(j) * values[j] for j in rows[row])))
            - labels[row]
        )
        for j in rows[row]:
            gradient = error * values[j]
            sigma = (
                math.sqrt(grad_sq_sums[j] + gradient**2) - math.sqrt(grad_sq_sums[j])
            ) / ftrl.alpha
            z[j] += gradient - sigma * weight(j)
            grad_sq_sums[j] += gradient**2
    assert ftrl.fit(rows, labels, values).tolist() == pytest.approx(
        [*map(weight, range(30))]
    )


def test_sampling_deduplicates_texts_and_caps_sample_size(spark):
    docs = documents(spark, [(i, f"text {i % 400}") for i in range(1_200)])
    labels = spark.range(1_200).selectExpr("id AS doc_id", "int(id >= 1190) AS toxic")
    for max_examples, expected_count in ((1_000, 400), (50, 50)):
        examples, totals = toxicity._sample_examples(docs, labels, max_examples)
        sampled = sorted_rows(examples, "example", "toxic")
        assert len(sampled) == len(dict(sampled)) == totals[0] == expected_count
        assert all(toxic == (int(text.split()[1]) >= 390) for text, toxic in sampled)


def test_fit_raises_when_model_exceeds_max_weights(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "MAX_WEIGHTS", 1)
    with pytest.raises(ValueError, match="raise the optimiser's l1"):
        ToxicityModel.fit(*make_training_tables(spark, 200))
