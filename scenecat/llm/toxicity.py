"""Score toxicity with FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

The labelled texts are partitioned into bounded shards, and feature counts are aggregated across all
of them. Each shard runs FTRL-proximal (McMahan et al., *Ad click prediction: a view from the
trenches*, 2013), and Spark averages each weight over the shards in which its feature occurs.
The texts are then reduced to the few features selected by L1, so far more of them fit in a shard,
and a second fit gives rare words weights that reflect the whole corpus.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, octet_length, size, xxhash64

from scenecat.functions.evaluation import ColumnOrName
from scenecat.llm.arrays import (
    hash_combine,
    explode_indices,
    list_sums,
    sizes_to_offsets,
    compress_ints,
    sigmoid,
    decompress_ints,
)
from scenecat.llm.documents import select_id_and_text
from scenecat.llm.shards import Shards, map_shards
from scenecat.llm.words import Words, blocks, map_texts
from scenecat.operators.skew import broadcast_if_small, lookup
from scenecat.session import materialize

# Approximate upper limits on the size of a training shard, in bytes and in texts.
SHARD_BYTES = 8 << 20
SHARD_TEXTS = 1 << 15

# Every task holds the model in memory. A model still larger after L1 is rejected, not truncated.
MAX_WEIGHTS = 1 << 22

# Word offsets for each feature type: unigrams, bigrams and 1-skip bigrams.
_NGRAM_PATTERNS = ((0,), (0, 1), (0, 2))

# An occurrence is packed into one integer: a 40-bit feature hash, then a 24-bit text index.
_TEXT_INDEX_MASK = np.uint64((1 << 24) - 1)
_PREFILTER_BITS = 20

# Smoothing: each feature is treated as if it also occurred in this many texts at the base rate.
_PRIOR_TEXTS = 3
_BIAS_SCALE = 0.25

# Weights are rounded to multiples of this, so their sum does not depend on shard order.
_WEIGHT_QUANTIZATION_STEP = 2.0**-16


@dataclass(frozen=True)
class Ftrl:
    """FTRL-proximal optimiser with per-coordinate rate ``alpha / (beta + |past gradients|)``."""

    alpha: float = 20.0
    beta: float = 1.0
    l1: float = 0.2
    l2: float = 0.001
    epochs: int = 6

    def fit(
        self, rows: list[np.ndarray], labels: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """Fit weights on sparse rows of feature indices, where feature ``j`` has ``values[j]``."""
        z = np.zeros(len(values))
        norms = np.zeros(len(values))
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for row in rng.permutation(len(rows)):
                active = rows[row]
                weights = self._weights(z[active], norms[active])
                gradient = (sigmoid(weights @ values[active]) - labels[row]) * values[
                    active
                ]
                new_norms = np.hypot(norms[active], gradient)
                z[active] += (
                    gradient - (new_norms - norms[active]) / self.alpha * weights
                )
                norms[active] = new_norms
        return self._weights(z, norms)

    def _weights(self, z: np.ndarray, norms: np.ndarray) -> np.ndarray:
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.beta + norms) / self.alpha + self.l2)


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse linear model: selected feature hashes in ascending order, their weights and a bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        optimiser: Ftrl = Ftrl(),
        max_examples: int = 1 << 20,
    ) -> "ToxicityModel":
        """Train on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

        Duplicate texts count once, as toxic if any copy is; null ids and labels are ignored. Larger
        inputs are sampled by hash down to ``max_examples`` texts. With no examples, every text
        scores 0.5. Texts are not truncated and need twenty times their size in memory.
        """
        examples, totals = _sample_examples(docs, labels, max_examples)
        initial_model = _fit_shards(examples, totals, _extract_occurrences, optimiser)
        featurized = examples.withColumn(
            "example", map_texts(initial_model._list, "array<bigint>", "example")
        )
        featurized = materialize(featurized)
        sizes = featurized.dropDuplicates(["key"]).withColumn(
            "bytes", 8 * size("example")
        )
        return _fit_shards(
            featurized, _compute_totals(sizes), _flatten_occurrences, optimiser
        )

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that the full text is toxic. Null or empty text uses bias only."""
        return map_texts(self._score, "double", text)

    def _score(self, texts: pa.Array) -> pa.Array:
        text_idx, feature_idx = self._present(texts)
        margins = np.bincount(text_idx, self.weights[feature_idx], len(texts))
        return pa.array(sigmoid(margins + self.bias))

    def _list(self, texts: pa.Array) -> pa.Array:
        text_idx, feature_idx = self._present(texts)
        offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(
            offsets, self.features[feature_idx].view(np.int64)
        )

    def _present(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, model feature index) pairs, sorted by text."""
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[self.features >> (64 - _PREFILTER_BITS)] = True
        occurrences = _extract_occurrences(texts)
        occurrences = _deduplicate_sorted(
            occurrences[
                prefilter[(occurrences >> (64 - _PREFILTER_BITS)).view(np.int64)]
            ]
        )
        hashes = occurrences & ~_TEXT_INDEX_MASK
        feature_idx = np.searchsorted(self.features, hashes, side="right") - 1
        in_model = self.features[feature_idx] == hashes
        return _sort_by_text(occurrences[in_model], feature_idx[in_model])


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Keep rows whose ``text``, scored independently, is below ``threshold``, with all columns."""
    return docs.where(model.score("text") < threshold)


def _extract_occurrences(texts: pa.Array) -> np.ndarray:
    parts = []
    for block in blocks(texts):
        words = Words.alphanumeric(texts[block])
        hashes = words.hashes()
        text_idx = np.repeat(
            np.arange(block.start, block.stop, dtype=np.uint64), words.counts
        )
        for salt, offsets in enumerate(_NGRAM_PATTERNS):
            end_text_idx = text_idx[offsets[-1] :]
            ngrams = hash_combine(
                salt,
                *(hashes[offset : offset + len(end_text_idx)] for offset in offsets),
            )
            parts.append(
                (ngrams & ~_TEXT_INDEX_MASK | end_text_idx)[
                    text_idx[: len(end_text_idx)] == end_text_idx
                ]
            )
    return np.concatenate(parts)


def _flatten_occurrences(lists: pa.Array) -> np.ndarray:
    return (lists.flatten().to_numpy() | lists.value_parent_indices().to_numpy()).view(
        np.uint64
    )


def _deduplicate_sorted(occurrences: np.ndarray) -> np.ndarray:
    occurrences.sort()
    return np.delete(occurrences, np.flatnonzero(occurrences[1:] == occurrences[:-1]))


def _sort_by_text(
    occurrences: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    text_idx = (occurrences & _TEXT_INDEX_MASK).view(np.int64)
    order = np.argsort(text_idx, kind="stable")
    return text_idx[order], features[order]


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> tuple[DataFrame, Row]:
    """Return ``example``, ``toxic`` and ``key`` for sampled texts, and their ``_compute_totals``.

    One document represents each distinct text. It is selected by hash to avoid shuffling the text.
    """
    valid_labels = labels.selectExpr("doc_id", "int(toxic) AS toxic").where(
        "toxic IN (0, 1)"
    )
    texts = select_id_and_text(docs).withColumn("digest", xxhash64("text"))
    digests = texts.select("doc_id", "digest", octet_length("text").alias("bytes"))
    deduplicated = (
        lookup(digests, valid_labels, ["doc_id"])
        .groupBy("digest", "bytes")
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
    )
    sample = materialize(deduplicated)
    if (count := sample.count()) > max_examples:
        candidates = sample.where(
            col("digest") / 2.0**64 + 0.5 <= (2 * max_examples + 100) / count
        )
        sample = materialize(candidates.orderBy("digest").limit(max_examples))
    sampled_texts = texts.join(
        broadcast_if_small(sample.drop("bytes")), ["doc_id", "digest"]
    )
    examples = sampled_texts.selectExpr(
        "text AS example", "toxic", "xxhash64(text, toxic) AS key"
    )
    return examples, _compute_totals(sample)


def _compute_totals(examples: DataFrame) -> Row:
    return examples.agg(F.count("*"), F.sum("toxic"), F.sum("bytes")).first()


def _fit_shards(
    examples: DataFrame,
    totals: Row,
    featurize: Callable[[pa.Array], np.ndarray],
    optimiser: Ftrl,
) -> ToxicityModel:
    """Write the examples to shards, then read each once to count features and once to fit."""
    num_examples, num_toxic, num_bytes = (total or 0 for total in totals)
    base_rate = (num_toxic + 1) / (num_examples + 2)
    num_shards = max(
        1, math.ceil(num_examples / SHARD_TEXTS), math.ceil(num_bytes / SHARD_BYTES)
    )
    shard_store = Shards.write(examples, "key", num_shards)

    def load_shard(shard_id: int) -> tuple[np.ndarray, np.ndarray] | None:
        if (shard := shard_store.read(shard_id)) is None:
            return None
        shard = shard.take(np.unique(shard["key"].to_numpy(), return_index=True)[1])
        pa.default_memory_pool().release_unused()
        return (
            _deduplicate_sorted(featurize(shard["example"].combine_chunks())),
            shard["toxic"].to_numpy(),
        )

    def count_features(shard_id: int) -> Iterator[pa.Table]:
        if shard_data := load_shard(shard_id):
            yield _count_shard_features(*shard_data, shard_id, num_shards)

    def fit(parts: pa.Table) -> pa.Table:
        shard_data = load_shard(parts["key"][0].as_py())
        counts = np.hstack(
            [
                _unpack_counts(p).astype(np.int32)
                for p in parts.sort_by("part")["counts"]
            ]
        )
        return _fit_shard(*shard_data, counts, base_rate, optimiser)

    def group_by_key(df: DataFrame) -> GroupedData:
        with_task_id = df.withColumn("task", col("key").cast("int"))
        return with_task_id.repartitionById(num_shards, "task").groupBy("task")

    counts_schema = "key bigint, part bigint, counts binary"
    shard_counts = map_shards(
        examples.sparkSession, range(num_shards), count_features, counts_schema
    )
    global_counts = group_by_key(shard_counts).applyInArrow(
        _merge_feature_counts, counts_schema
    )
    model = _average_shard_weights(
        group_by_key(global_counts).applyInArrow(
            fit, "feature bigint, weight double, shards bigint"
        )
    )
    shard_store.discard()
    return model


def _count_shard_features(
    occurrences: np.ndarray, labels: np.ndarray, shard: int, num_ranges: int
) -> pa.Table:
    """Count texts and toxic texts per feature in a shard, returning one row per hash range."""
    features, text_counts = np.unique(
        occurrences & ~_TEXT_INDEX_MASK, return_counts=True
    )
    toxic_counts = list_sums(
        labels[occurrences & _TEXT_INDEX_MASK], sizes_to_offsets(text_counts)
    )
    bounds = np.searchsorted(
        (features >> 32) * num_ranges >> 32, np.arange(1, num_ranges, dtype=np.uint64)
    )
    parts = np.split(
        np.array([features.view(np.int64), text_counts, toxic_counts]), bounds, axis=1
    )
    counts = [compress_ints(part) for part in parts]
    return pa.table(
        {
            "key": np.arange(num_ranges),
            "part": np.full(num_ranges, shard),
            "counts": counts,
        }
    )


def _merge_feature_counts(tallies: pa.Table) -> pa.Table:
    """Return, for each shard, the global text, toxic text and shard counts of its features."""
    parts = [_unpack_counts(part) for part in tallies["counts"]]
    features, text_counts, toxic_counts = np.hstack(parts)
    feature_idx = np.unique(features, return_inverse=True)[1]
    totals = np.array(
        [
            np.bincount(feature_idx, weights)
            for weights in (text_counts, toxic_counts, None)
        ],
        np.int64,
    )
    indices_by_shard = np.split(
        feature_idx, np.cumsum([part.shape[1] for part in parts])[:-1]
    )
    counts = [
        compress_ints(totals.take(indices, axis=1)) for indices in indices_by_shard
    ]
    return pa.table({"key": tallies["part"], "part": tallies["key"], "counts": counts})


def _unpack_counts(packed: pa.Scalar) -> np.ndarray:
    return decompress_ints(packed.as_py(), np.int64).reshape(3, -1)


def _fit_shard(
    occurrences: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    base_rate: float,
    optimiser: Ftrl,
) -> pa.Table:
    """Fit one shard on sorted occurrences, scaling each feature by its association with the label.

    With binary values, a text's thousands of neutral features would outweigh its few toxic ones.
    The feature ``counts`` and the toxic ``base_rate`` are computed over all labelled texts, and
    features that occur in only one of those texts are dropped.
    """
    features, local_counts = np.unique(
        occurrences & ~_TEXT_INDEX_MASK, return_counts=True
    )
    keep_mask = counts[0] > 1
    occurrences, features = (
        occurrences[np.repeat(keep_mask, local_counts)],
        features[keep_mask],
    )
    text_counts, toxic_counts, shard_counts = counts[:, keep_mask]
    lift = (toxic_counts + _PRIOR_TEXTS * base_rate) / (
        text_counts + _PRIOR_TEXTS
    ) - base_rate
    values = np.append((lift / max(base_rate, 1 - base_rate)) ** 2, _BIAS_SCALE)

    text_idx, feature_idx = _sort_by_text(
        occurrences, explode_indices(local_counts[keep_mask])[0]
    )
    indices_by_text = np.split(
        feature_idx, np.searchsorted(text_idx, np.arange(1, len(labels)))
    )
    rows = [np.append(indices, len(features)) for indices in indices_by_text]
    weights = (
        np.round(
            optimiser.fit(rows, labels, values) * values / _WEIGHT_QUANTIZATION_STEP
        )
        * _WEIGHT_QUANTIZATION_STEP
    )
    nonzero = np.flatnonzero(weights[:-1])
    hashes = pa.array([*features[nonzero].view(np.int64), None], pa.int64())
    weights = weights[np.append(nonzero, -1)]
    shard_counts = pa.array([*shard_counts[nonzero], None], pa.int64())
    return pa.table({"feature": hashes, "weight": weights, "shards": shard_counts})


def _average_shard_weights(shard_weights: DataFrame) -> ToxicityModel:
    """Average each weight over all shards that contain its feature, even where L1 zeroed it."""
    num_shards = coalesce(F.max("shards"), F.count("*"))
    averages = shard_weights.groupBy("feature").agg(
        (F.sum("weight") / num_shards).alias("weight")
    )
    collected = averages.limit(MAX_WEIGHTS + 2).toArrow()
    if len(collected) > MAX_WEIGHTS + 1:
        raise ValueError(
            f"the model has over {MAX_WEIGHTS} weights; raise the optimiser's l1"
        )
    bias = sum(
        collected["weight"].filter(collected["feature"].is_null()).to_pylist(), 0.0
    )
    features, weights = (column.to_numpy() for column in collected.drop_null().columns)
    order = np.argsort(features.view(np.uint64))
    return ToxicityModel(features.view(np.uint64)[order], weights[order], bias)
