"""Identify a document's languages and their proportions using a mixture of n-gram models.

Each language is a distribution over hashed byte n-grams. A document is modeled as a sequence of
short word spans, each drawn from one language. Expectation-maximisation (EM) estimates the maximum
likelihood proportions, and a language is added to the document's set only if it improves the
likelihood by more than a penalty (based on Lui, Lau and Baldwin, *Automatic detection and language
identification of multilingual documents*, 2014).
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scenecat.functions.evaluation import ColumnOrName
from scenecat.llm.arrays import explode_indices, list_sums, sizes_to_offsets
from scenecat.llm.words import Words, blocks, map_blocks, map_texts

UNDETERMINED = "und"

# Cap the number of labels, since every task holds half a megabyte per language.
MAX_LANGUAGES = 256

_BUCKET_BITS = 17
_NUM_BUCKETS = 1 << _BUCKET_BITS
_NGRAM_SIZES = (2, 3, 4)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHUNK_BYTES = 1 << 17
_SPAN_WORDS = 4
_EM_STEPS = 8

# Fraction of each language's probability mass that is spread uniformly over all buckets.
_SMOOTHING = 0.01

# Floor on a span's relative likelihood under any language, to limit the impact of outlier words.
_MIN_LIKELIHOOD = 1e-4

_RESULT_TYPE = "struct<lang: string, score: double, shares: map<string, double>>"


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language ID model with one row of n-gram bucket log probabilities per language."""

    languages: list[str]
    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> "LanguageIdentifier":
        """Fit the model by counting the n-grams in ``text`` for each ``lang``.

        Rows with no language or no words are ignored. Duplicate rows are counted each time.
        """
        labelled_df = docs.selectExpr("string(lang) AS lang", "string(text) AS text")
        if labelled_df.select("lang").dropna().distinct().count() > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        counts_df = map_blocks(
            labelled_df.dropna(), _count_ngrams, "lang string, bucket int, grams bigint"
        )
        totals = (
            counts_df.groupBy("lang", "bucket")
            .agg(F.sum("grams").alias("grams"))
            .toArrow()
        )
        languages = totals["lang"].unique().sort()
        counts = np.zeros((len(languages), _NUM_BUCKETS))
        lang_indices = pc.index_in(totals["lang"], languages).to_numpy()
        counts[lang_indices, totals["bucket"].to_numpy()] = totals["grams"].to_numpy()
        frequencies = counts / counts.sum(axis=1, keepdims=True)
        smoothed = (1 - _SMOOTHING) * frequencies + _SMOOTHING / _NUM_BUCKETS
        return cls(languages.to_pylist(), np.log(smoothed).astype(np.float32))

    def identify(self, text: ColumnOrName, penalty: float = 3.0) -> Column:
        """Return a struct of the primary ``lang``, its ``score`` and per-language ``shares``.

        Each additional language must improve the log likelihood by ``penalty * log(1 + words)``.
        The score is the primary language's share times its posterior against the unselected
        languages. Ties are broken by language name. Null texts and texts without letters return
        ``und`` with score 0 and no shares, as do all texts if the model is empty. Long texts are
        not split and need about 20x their size in memory.
        """
        return map_texts(
            lambda texts: self._identify(texts, penalty), _RESULT_TYPE, text
        )

    def _identify(self, texts: pa.Array, penalty: float) -> pa.Array:
        labels = pa.array([UNDETERMINED, *self.languages])
        shares = np.zeros((len(texts), len(labels)))
        scores = np.zeros(len(texts))
        valid_rows = pc.indices_nonzero(
            pc.match_substring_regex(texts, r"\pL")
        ).to_numpy()
        if self.languages and len(valid_rows):
            words = Words.alphanumeric(texts.take(valid_rows))
            penalties = penalty * np.log1p(words.counts)
            mixtures, scores[valid_rows] = _infer_language_shares(
                *self._span_log_likelihoods(words), penalties
            )
            shares[valid_rows, 1:] = mixtures.T
        is_selected = shares > 0
        share_maps = pa.MapArray.from_arrays(
            sizes_to_offsets(is_selected.sum(axis=1)),
            labels.take(np.nonzero(is_selected)[1]),
            shares[is_selected],
        )
        primary_langs = labels.take(shares.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [primary_langs, scores, share_maps], ["lang", "score", "shares"]
        )

    def _span_log_likelihoods(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the (languages, spans) log likelihood matrix and the span count of each text."""
        word_bytes, word_starts = words.spaced()
        span_counts = -(-words.counts // _SPAN_WORDS)
        text_idx, span_idx = explode_indices(span_counts)
        span_starts = word_starts[words.offsets[text_idx] + _SPAN_WORDS * span_idx]
        sums = np.zeros((len(self.languages), len(span_starts)), np.float32)
        for offset, buckets in _hash_ngrams(word_bytes, word_starts):
            first, last = np.searchsorted(
                span_starts, [offset + 1, offset + buckets.shape[1]]
            )
            boundaries = np.maximum(span_starts[first - 1 : last] - offset, 0)
            for lang_sums, log_probs in zip(sums, self.log_probabilities):
                lang_sums[first - 1 : last] += np.add.reduceat(
                    log_probs.take(buckets).sum(axis=0), boundaries
                )
        # Divide by the number of n-grams that overlap each byte, so it counts as evidence once.
        return sums / sum(_NGRAM_SIZES), span_counts


def _hash_ngrams(
    word_bytes: bytes, word_starts: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each chunk's offset and the hash buckets of the n-grams ending at each of its bytes.

    An n-gram extends back no further than the space before its word, so it never spans two texts.
    """
    windows = np.ndarray(
        len(word_bytes), ">u4", b"   " + word_bytes + b" ", strides=(1,)
    ).astype(np.uint32)
    windows[word_starts[:-1]] &= 0xFFFF
    windows[word_starts[:-1] + 1] &= 0xFFFFFF
    masks = np.array([(1 << 8 * size) - 1 for size in _NGRAM_SIZES], np.uint32)
    for offset in range(0, len(windows), _CHUNK_BYTES):
        hashes = (
            windows[offset : offset + _CHUNK_BYTES] & masks[:, None]
        ) * _HASH_MULTIPLIER
        yield offset, (hashes >> (32 - _BUCKET_BITS)).astype(np.intp)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_NUM_BUCKETS, np.int64))
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for block in blocks(texts):
                for _, buckets in _hash_ngrams(
                    *Words.alphanumeric(texts[block]).spaced()
                ):
                    counts[lang.as_py()] += np.bincount(
                        buckets.ravel(), minlength=_NUM_BUCKETS
                    )
    for lang, bucket_counts in counts.items():
        used_buckets = np.flatnonzero(bucket_counts).astype(np.int32)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(used_buckets)),
                "bucket": used_buckets,
                "grams": bucket_counts[used_buckets],
            }
        )


def _infer_language_shares(
    log_likelihoods: np.ndarray, span_counts: np.ndarray, penalties: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select each text's language set and return the (languages, texts) shares and the scores.

    Uses greedy forward selection: rank languages by their share in a mixture of all languages,
    start with the top one, and add the rest in order until a gain no longer exceeds the penalty.
    """
    relative_ll = log_likelihoods - log_likelihoods.max(axis=0)
    relative_ll = np.maximum(relative_ll, np.log(_MIN_LIKELIHOOD), dtype=float)
    likelihoods = np.exp(relative_ll)
    monolingual_ll = list_sums(relative_ll, sizes_to_offsets(span_counts))
    full_mixture, _ = _run_em(
        likelihoods, span_counts, np.ones(monolingual_ll.shape, bool)
    )
    top_lang, *candidates = np.argsort(-full_mixture, axis=0, kind="stable")

    lang_indices = np.arange(len(monolingual_ll))[:, None]
    shares = (lang_indices == top_lang).astype(float)
    best_ll = (monolingual_ll * shares).sum(axis=0)
    is_active = np.ones(len(span_counts), bool)
    for candidate in candidates:
        lang_mask = ((shares > 0) | (lang_indices == candidate))[:, is_active]
        active_likelihoods = likelihoods.compress(
            np.repeat(is_active, span_counts), axis=1
        )
        trial_shares, trial_ll = _run_em(
            active_likelihoods, span_counts[is_active], lang_mask
        )
        improved = trial_ll - best_ll[is_active] > penalties[is_active]
        is_active[is_active] = improved
        shares[:, is_active], best_ll[is_active] = (
            trial_shares[:, improved],
            trial_ll[improved],
        )
        if not is_active.any():
            break

    primary_ll = np.take_along_axis(monolingual_ll, shares.argmax(axis=0)[None], axis=0)
    unselected_odds = np.exp(np.minimum(monolingual_ll - primary_ll, 0)) * (shares == 0)
    return shares, shares.max(axis=0) / (1 + unselected_odds.sum(axis=0))


def _run_em(
    likelihoods: np.ndarray, span_counts: np.ndarray, lang_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run vectorized EM over the languages in ``lang_mask``; return shares and log likelihoods."""
    offsets = sizes_to_offsets(span_counts)
    shares = lang_mask / lang_mask.sum(axis=0)
    for _ in range(_EM_STEPS):
        joint = likelihoods * np.repeat(shares, span_counts, axis=1)
        evidence = joint.sum(axis=0)
        shares = list_sums(joint / evidence, offsets) / span_counts
    return shares, list_sums(np.log(evidence), offsets)
