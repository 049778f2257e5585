"""Test language identification and mixture estimation on held-out texts."""

import math
import random

import numpy as np
import pytest

from scenecat.llm import language_id
from scenecat.llm.language_id import LanguageIdentifier
from tests.llm.corpus import SYLLABLES, with_conflicting_columns, documents, random_text


def make_labelled_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "lang string, text string").coalesce(2)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(7)
    rows = [
        (lang, random_text(rng, 200, lang)) for lang in SYLLABLES for _ in range(10)
    ]
    edge_case_rows = [(None, "unlabelled"), ("xx", None), ("yy", "?!"), rows[0]]
    return LanguageIdentifier.fit(make_labelled_df(spark, rows + edge_case_rows))


def identify(spark, model, texts):
    result_df = documents(spark, enumerate(texts)).select(
        "doc_id", model.identify("text").alias("x")
    )
    return [row.x for row in sorted(result_df.collect(), key=lambda row: row.doc_id)]


def test_held_out_monolingual_texts_are_assigned_a_single_language(spark, model):
    rng = random.Random(8)
    cases = [(lang, size) for lang in SYLLABLES for size in (3, 10, 500)] + [
        ("de", 200_000)
    ]
    predictions = identify(
        spark, model, [random_text(rng, size, lang).upper() for lang, size in cases]
    )
    assert [(row.lang, row.shares) for row in predictions] == [
        (lang, {lang: 1}) for lang, _ in cases
    ]
    assert all(0.9 < row.score <= 1 for row in predictions)


def test_estimates_mixture_proportions_and_ignores_isolated_foreign_words(spark, model):
    rng = random.Random(9)
    mixtures = [
        {"en": 280, "de": 120},
        {"es": 500, "en": 300, "de": 200},
        {"en": 400, "es": 2},
    ]
    texts = [
        " ".join(random_text(rng, n, lang) for lang, n in mixture.items())
        for mixture in mixtures
    ]
    bilingual, trilingual, mostly_english = identify(spark, model, texts)
    assert bilingual.shares == pytest.approx({"en": 0.7, "de": 0.3}, abs=0.02)
    assert trilingual.shares == pytest.approx(
        {"es": 0.5, "en": 0.3, "de": 0.2}, abs=0.02
    )
    assert (trilingual.lang, trilingual.score) == ("es", pytest.approx(0.5, abs=0.02))
    assert mostly_english.shares == {"en": 1}


def test_texts_without_letters_are_undetermined_and_rows_are_independent(spark, model):
    predictions = identify(spark, model, [None, "", "12 ?! ½", "ü", "漢", "thing", "ü"])
    assert list(map(tuple, predictions[:3])) == [("und", 0, {})] * 3
    assert predictions[3] == predictions[6]
    assert predictions[3].lang == "de"
    assert predictions[4].lang in model.languages == ["de", "en", "es"]


def test_ties_break_alphabetically_and_untrained_model_returns_undetermined(spark):
    same_text_df = make_labelled_df(spark, [("b", "same words"), ("a", "same words")])
    (tied,) = identify(spark, LanguageIdentifier.fit(same_text_df), ["same"])
    assert (tied.lang, tied.score) == ("a", 0.5)
    untrained = LanguageIdentifier.fit(same_text_df.limit(0))
    assert identify(spark, untrained, ["same"])[0].lang == "und"
    assert identify(spark, untrained, []) == []


def test_fit_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1"):
        LanguageIdentifier.fit(make_labelled_df(spark, [("a", "x"), ("b", "y")]))


def reference_mixture(spans, penalty):
    """Compute one text's language shares from per-span likelihoods, without vectorization."""

    def fit_shares(languages):
        shares = dict.fromkeys(languages, 1 / len(languages))
        for _ in range(language_id._EM_STEPS):
            totals = [
                sum(share * span[lang] for lang, share in shares.items())
                for span in spans
            ]
            for lang in shares:
                shares[lang] *= sum(
                    span[lang] / t for span, t in zip(spans, totals)
                ) / len(spans)
        return shares, sum(map(math.log, totals))

    initial_shares, _ = fit_shares(range(3))
    top_language, *candidates = sorted(
        initial_shares, key=initial_shares.get, reverse=True
    )
    shares, best_log_likelihood = fit_shares([top_language])
    for candidate in candidates:
        candidate_shares, log_likelihood = fit_shares([*shares, candidate])
        if log_likelihood - best_log_likelihood <= penalty:
            break
        shares, best_log_likelihood = candidate_shares, log_likelihood
    return [shares.get(language, 0) for language in range(3)]


def test_vectorized_inference_matches_reference():
    rng = np.random.default_rng(24)
    log_likelihoods = [
        rng.normal(scale=4, size=(size, 3)) for size in rng.integers(1, 12, 60)
    ]
    span_counts = np.array([len(spans) for spans in log_likelihoods])
    shares, _ = language_id._infer_language_shares(
        np.vstack(log_likelihoods).T, span_counts, np.full(60, 4.0)
    )
    likelihoods = (
        np.exp(x - x.max(axis=1)[:, None]).clip(language_id._MIN_LIKELIHOOD)
        for x in log_likelihoods
    )
    assert shares.T == pytest.approx(
        np.array([reference_mixture(spans, 4) for spans in likelihoods])
    )
    assert set(np.count_nonzero(shares, axis=0)) == {1, 2, 3}
