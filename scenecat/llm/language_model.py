"""Train a maximum-entropy language model on a full corpus and score texts by likelihood.

Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended. The counts and
ranks of all words stay in a Spark table. Tasks hold only the most frequent words in memory, which
also keeps hot keys out of the joins that look up the ranks of rare words. In a token's history, a
rare word is represented by its hash.

The encoded texts are shuffled once into shards of bounded size. Training runs for a few rounds,
each on a different subset of the shards. Within a round, every shard starts from the same weights
and runs one gradient pass, and Spark averages the weight deltas.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    inline,
    least,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    when,
    xxhash64,
)

from scenecat.llm.arrays import (
    from_byte_planes,
    list_sums,
    sizes_to_offsets,
    to_byte_planes,
)
from scenecat.llm.documents import select_id_and_text
from scenecat.llm.maxent import build_histories
from scenecat.llm.shards import Shards, materialize_as_parquet, map_shards
from scenecat.llm.weight_blocks import DELTA_SCHEMA, WeightBlocks
from scenecat.llm.word_classes import Priors
from scenecat.llm.word_index import WordIndex
from scenecat.llm.words import Words, map_blocks

# Additive smoothing applied to every count, including that of unseen words.
SMOOTHING = 0.1

# Approximate maximum number of tokens per training shard.
SHARD_TOKENS = 1 << 22

# The end-of-text token is represented by the empty string.
_END_TOKEN = ""

# Maximum length and minimum share of all tokens for a word to qualify as common.
_MAX_COMMON_BYTES = 64
_MIN_COMMON_SHARE = 2.0**-23

# Encoded tokens are buffered up to this size before their weights are fetched.
_SCORING_BYTES = 8 << 20

# Per-partition size limit for hash joins on rare words, and the overhead per hash table entry.
_MAX_HASHED_BYTES = 32 << 20
_ENTRY_BYTES = 96


@dataclass(frozen=True)
class _Vocabulary:
    """The end token and the most frequent words in rank order, with counts and corpus totals."""

    words: pa.Array
    counts: np.ndarray
    tokens: int
    distinct: int

    @property
    def mass(self) -> float:
        return self.tokens + SMOOTHING * (self.distinct + 1)

    @property
    def probabilities(self) -> np.ndarray:
        return (self.counts + SMOOTHING) / self.mass

    @cached_property
    def index(self) -> WordIndex:
        return WordIndex(self.words)

    def encode(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Replace ``text`` with ``tokens`` (ranks or negative hashes) and its ``rare`` words."""
        words = Words.between_spaces(batch["text"])
        tokens = self.index.find(words)
        rare_indices = np.flatnonzero(tokens < 0)
        tokens[rare_indices] = ~(words.hashes(rare_indices) >> 33).astype(np.int32)
        terminated = np.insert(tokens, words.offsets[1:], 0)
        rare_offsets = rare_indices.searchsorted(words.offsets)
        rare_words = pa.ListArray.from_arrays(
            rare_offsets, words.strings_at(rare_indices)
        )
        return (
            batch.drop_columns("text")
            .append_column(
                "tokens",
                pa.ListArray.from_arrays(
                    sizes_to_offsets(words.counts + 1), terminated
                ),
            )
            .append_column("rare", rare_words)
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: word counts, rare word ranks, the common vocabulary and the weights."""

    counts: DataFrame
    rare: DataFrame
    rare_bytes: int
    lexicon: _Vocabulary
    weights: WeightBlocks

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        rounds: int = 3,
        rate: float = 0.15,
        common_words: int = 1 << 18,
    ) -> "LanguageModel":
        """Train for one epoch on ``docs``. The result does not depend on partitioning.

        Null texts are treated as empty, and duplicate rows are counted each time. A model trained
        on no documents scores every text as zero.
        """
        texts_df = select_id_and_text(docs)
        partial_counts = map_blocks(
            texts_df.select("text"), _count_words, "word string, count bigint"
        )
        counts = materialize_as_parquet(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        vocab = _collect_vocabulary(counts, common_words)
        rare_df = _rank_rare_words(counts, vocab)
        rare_bytes = (
            rare_df.agg(F.sum(octet_length("word") + _ENTRY_BYTES)).first()[0] or 0
        )
        weights = WeightBlocks.untrained(_build_priors(vocab, rare_df), vocab.tokens)

        num_shards = rounds * max(1, math.ceil(vocab.tokens / rounds / SHARD_TOKENS))
        token_shards, rank_shards = _encode_shards(
            texts_df, vocab, _with_join_hint(rare_df, rare_bytes), num_shards
        )
        for round_idx in range(rounds):
            train_fn = partial(_train_shard, token_shards, rank_shards, weights, rate)
            deltas_df = map_shards(
                docs.sparkSession,
                range(round_idx, num_shards, rounds),
                train_fn,
                DELTA_SCHEMA,
            )
            stale_weights = weights.stored
            weights = weights.updated(deltas_df)
            if stale_weights:
                stale_weights.discard()
        token_shards.discard()
        rank_shards.discard()
        return cls(counts, rare_df, rare_bytes, vocab, weights)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each text's log10 probability as ``score`` and its unigram ``base_score``.

        The output also has ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and
        ``train_tokens``. A null or empty text is a single end token. Rows are scored independently,
        even with null or duplicate ids; other columns are ignored. Long texts are not split and
        need about 20x their size in memory.
        """
        vocab = self.lexicon
        weights = self.weights
        unseen_rank = self.weights.priors.unseen

        def score_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encoded = _coalesce_batches(map(vocab.encode, batches))
            return (_score_common(batch, vocab, weights) for batch in encoded)

        def score_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (_score_rare(batch, weights) for batch in _coalesce_batches(batches))

        scored_df = map_blocks(
            select_id_and_text(docs),
            score_common,
            "doc_id bigint, n_tokens bigint, known bigint, base double, gain double,"
            " rare array<struct<word: string, history: binary>>",
        )
        scored_df = materialize_as_parquet(
            scored_df.withColumn("row", monotonically_increasing_id())
        )
        probability = (coalesce("count", lit(0)) + SMOOTHING) / vocab.mass
        ranks_df = _with_join_hint(self.rare, self.rare_bytes)
        rare_df = scored_df.select("row", inline("rare")).join(ranks_df, "word", "left")
        rare_df = rare_df.select(
            "row",
            "history",
            coalesce("rank", lit(unseen_rank)).alias("rank"),
            log10(probability).alias("base"),
        )
        rare_df = rare_df.mapInArrow(
            score_rare, "row bigint, known bigint, base double, gain double"
        )
        rare_df = rare_df.groupBy("row").agg(
            F.sum("known").alias("rare_known"),
            F.sum("base").alias("rare_base"),
            F.sum("gain").alias("rare_gain"),
        )
        base_score = col("base") + coalesce("rare_base", lit(0.0))
        gain = col("gain") + coalesce("rare_gain", lit(0.0))
        return scored_df.join(rare_df, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("known") + coalesce("rare_known", lit(0))).alias("n_known"),
            lit(vocab.tokens).cast("bigint").alias("train_tokens"),
            base_score.alias("base_score"),
            least(base_score + gain, lit(0.0)).alias("score"),
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, counts = Words.between_spaces(batch["text"]).tally()
        yield pa.record_batch({"word": words, "count": counts})
        yield pa.record_batch({"word": [_END_TOKEN], "count": [len(batch)]})


def _collect_vocabulary(counts: DataFrame, common_words: int) -> _Vocabulary:
    is_end = col("word") == _END_TOKEN
    totals_df = counts.agg(
        F.sum("count"), F.count("*"), F.sum(when(is_end, col("count")))
    )
    num_tokens, num_distinct, end_count = (total or 0 for total in totals_df.first())
    eligible_df = counts.where(
        octet_length("word").between(1, _MAX_COMMON_BYTES)
        & (col("count") >= num_tokens * _MIN_COMMON_SHARE)
    )
    top_words = eligible_df.orderBy(desc("count"), "word").limit(common_words).toArrow()
    words = pa.concat_arrays(
        [pa.array([_END_TOKEN]), *top_words["word"].cast(pa.string()).chunks]
    )
    return _Vocabulary(
        words,
        np.append(end_count, top_words["count"].to_numpy()),
        num_tokens,
        num_distinct,
    )


def _rank_rare_words(counts: DataFrame, vocab: _Vocabulary) -> DataFrame:
    """Return ``word``, ``count`` and ``rank`` (by descending count) for words not in ``vocab``."""
    count, word = col("count"), col("word")
    in_vocab = word == _END_TOKEN
    if len(vocab.words) > 1:
        min_count = int(vocab.counts[-1])
        last_word = vocab.words[-1].as_py()
        within_cutoff = (count > min_count) | (
            (count == min_count) & (word <= last_word)
        )
        in_vocab |= within_cutoff & (octet_length(word) <= _MAX_COMMON_BYTES)
    # ``serial`` has the range partition id in its upper bits and the row index in the lower 33.
    sorted_df = counts.where(~in_vocab).orderBy(count.desc(), word)
    indexed_df = materialize_as_parquet(
        sorted_df.withColumn("serial", monotonically_increasing_id())
    )
    partition_sizes = dict(
        indexed_df.groupBy(shiftright("serial", 33)).count().collect()
    )
    offsets = sizes_to_offsets(
        [partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))]
    )
    offset_sql = (
        f"from_json('{offsets.tolist()}', 'array<bigint>')[int(shiftright(serial, 33))]"
    )
    rank = expr(f"{len(vocab.words)} + {offset_sql} + serial % {1 << 33} AS rank")
    return indexed_df.select(word, count, rank)


def _with_join_hint(rare: DataFrame, size: int) -> DataFrame:
    """Hint a shuffle hash join if partitions are small, else a sort-merge join, which can spill.

    Neither side is broadcast, since Spark cannot estimate how many words a shard or text produces.
    """
    num_partitions = int(rare.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rare.hint(
        "shuffle_hash" if size <= num_partitions * _MAX_HASHED_BYTES else "merge"
    )


def _build_priors(vocab: _Vocabulary, rare: DataFrame) -> Priors:
    """Build unigram priors for all words, collecting only a histogram of the rare word counts."""
    histogram = rare.groupBy("count").agg(F.count("*").alias("words")).toArrow()
    histogram = histogram.sort_by([("count", "descending")])
    counts = np.append(vocab.counts, histogram["count"].to_numpy())
    run_lengths = np.append(np.ones_like(vocab.counts), histogram["words"].to_numpy())
    return Priors.of_runs((counts + SMOOTHING) / vocab.mass, run_lengths)


def _encode_shards(
    texts_df: DataFrame, vocab: _Vocabulary, rare: DataFrame, shards: int
) -> tuple[Shards, Shards]:
    """Write and return two sets of shards: each text's ``tokens`` and each rare word's ``rank``."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(vocab.encode, batches):
            byte_planes = [
                to_byte_planes(tokens.values.to_numpy()) for tokens in batch["tokens"]
            ]
            yield pa.record_batch(
                {"key": batch["key"], "tokens": byte_planes, "rare": batch["rare"]}
            )

    keyed_df = texts_df.select(xxhash64("doc_id", "text").alias("key"), "text")
    schema = "key bigint, tokens binary, rare array<string>"
    token_shards = Shards.write(
        map_blocks(keyed_df, encode_batches, schema), "key", shards
    )
    list_rare_words = partial(_distinct_rare_words, token_shards)
    words_df = map_shards(
        texts_df.sparkSession,
        range(shards),
        list_rare_words,
        "shard bigint, word string",
    )
    ranks_df = words_df.join(rare, "word").select("shard", "word", "rank")
    return token_shards, Shards.write(ranks_df, "shard", shards)


def _distinct_rare_words(encoded: Shards, number: int) -> Iterator[pa.Table]:
    """Yield a table of the distinct rare words in a shard."""
    if shard := encoded.read(number):
        words = pc.list_flatten(shard["rare"]).unique()
        yield pa.table({"shard": np.full(len(words), number), "word": words})


def _train_shard(
    encoded: Shards, ranked: Shards, weights: WeightBlocks, rate: float, number: int
) -> Iterable[pa.Table]:
    if (shard := encoded.read(number)) is None:
        return ()
    shard = shard.sort_by("key")
    tokens = np.concatenate(
        [from_byte_planes(planes.as_buffer(), np.int32) for planes in shard["tokens"]]
    )
    ranks = tokens.astype(
        np.result_type(np.int32, np.min_scalar_type(-weights.priors.unseen))
    )
    if rank_lookup := ranked.read(number):
        indices = pc.index_in(pc.list_flatten(shard["rare"]), rank_lookup["word"])
        ranks[tokens < 0] = rank_lookup["rank"].take(indices).to_numpy()
    del shard, rank_lookup
    pa.default_memory_pool().release_unused()
    return weights.learn(ranks, tokens, rate, number)


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= _SCORING_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _score_common(
    batch: pa.RecordBatch, vocab: _Vocabulary, weights: WeightBlocks
) -> pa.RecordBatch:
    """Score the common tokens of each text and emit its rare words and histories for lookup."""
    tokens = batch["tokens"].values.to_numpy()
    offsets = batch["tokens"].offsets.to_numpy()
    rare_words = batch["rare"].values
    history = build_histories(tokens)
    is_common = tokens >= 0
    packed_history = pa.Array.from_buffers(
        pa.binary(len(history) * history.itemsize),
        len(rare_words),
        [None, pa.py_buffer(history.compress(~is_common, axis=1).T.copy())],
    )
    history = history.compress(is_common, axis=1)
    gains = np.zeros(len(tokens))
    gains[is_common] = weights.gains(tokens[is_common], history)
    ranks = np.maximum(tokens, -1)
    rare_structs = pa.StructArray.from_arrays(
        [rare_words, packed_history.cast(pa.binary())], ["word", "history"]
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(offsets).astype(np.int64),
            "known": list_sums(np.append(vocab.counts > 0, False)[ranks], offsets),
            "base": list_sums(
                np.append(np.log10(vocab.probabilities), 0)[ranks], offsets
            ),
            "gain": list_sums(gains, offsets),
            "rare": pa.ListArray.from_arrays(batch["rare"].offsets, rare_structs),
        }
    )


def _score_rare(batch: pa.RecordBatch, weights: WeightBlocks) -> pa.RecordBatch:
    """Sum ``known``, ``base`` and ``gain`` over consecutive rare tokens with the same ``row``."""
    row_ids = batch["row"].to_numpy()
    ranks = batch["rank"].to_numpy()
    packed_history = pc.binary_join(
        pa.ListArray.from_arrays([0, len(batch)], batch["history"]), b""
    )
    history = (
        np.frombuffer(packed_history[0].as_py(), np.int32)
        .reshape(len(batch), -1)
        .T.copy()
    )
    offsets = np.flatnonzero(np.diff(row_ids, prepend=-1, append=-1))
    return pa.record_batch(
        {
            "row": row_ids[offsets[:-1]],
            "known": list_sums(ranks < weights.priors.unseen, offsets),
            "base": list_sums(batch["base"].to_numpy(), offsets),
            "gain": list_sums(weights.gains(ranks, history), offsets),
        }
    )
