"""Find exact duplicates by exchanging Golomb-coded fingerprints, to avoid shuffling unique texts.

1. Each partition sorts its fingerprints and sends each shard (``owner``) its range, compressed.
2. Each shard responds with a bitmap that flags the fingerprints occurring more than once.
3. Each partition reads its responses and shuffles only the flagged texts for bytewise comparison.

The algorithm follows Sanders, Schlag and Müller, *Communication efficient algorithms for
fundamental big data problems* (2013). Spark tasks keep no state between stages, so each bitmap is
stored with its encoded fingerprints in a shared directory (``mailbox``) for the sender to read.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, explode, lit, pmod, sha2, xxhash64

from scenecat import files
from scenecat.llm import golomb
from scenecat.llm.arrays import sizes_to_offsets
from scenecat.llm.documents import select_id_and_text, keep_representatives
from scenecat.operators.skew import lookup
from scenecat.session import materialize
from scenecat.sinks.store import Workspace

# The shard count scales so that each shard holds at most roughly this many fingerprints.
FINGERPRINTS_PER_SHARD = 1 << 21
_MIN_SHARDS = 16

# Coalesce to at most this many partitions, without a shuffle. This caps the senders per shard at
# any corpus size, so a full shard's messages average at least 256 fingerprints.
MAX_SENDERS = 1 << 13

# A sender sorts and flushes its buffer once it reaches both this total size and this size per shard.
_MIN_SORT_SIZE = 1 << 20
_MIN_MESSAGE_SIZE = 512

_MESSAGE_SCHEMA = "sender int, owner bigint, code binary, repeated binary"
_CANDIDATE_GROUP_SCHEMA = "text string, text_sha256 string, doc_ids array<bigint>"


def find_duplicates(docs: DataFrame, extra_bits: int = 10) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Among byte-identical texts, the largest ``doc_id`` is kept. About one in ``2 ** extra_bits``
    unique texts is shuffled as a false positive; this does not affect the result.

    Null text is treated as empty, and a null id sorts before all others. Duplicate rows are each
    counted and get the same result. Other columns are ignored. Empty input gives an empty result.
    """
    texts = select_id_and_text(docs).coalesce(MAX_SENDERS)
    row_count = texts.count()
    num_shards = max(_MIN_SHARDS, math.ceil(row_count / FINGERPRINTS_PER_SHARD))
    span = (row_count // num_shards + 1) << extra_bits
    texts = texts.withColumn(
        "fingerprint", pmod(xxhash64("text"), lit(num_shards * span))
    )

    mailbox = Workspace(docs.sparkSession).path("bitmaps")
    encode_messages = partial(
        _encode_shard_messages,
        span=span,
        load=max(_MIN_SORT_SIZE, num_shards * _MIN_MESSAGE_SIZE),
    )
    messages = texts.select("fingerprint").mapInArrow(encode_messages, _MESSAGE_SCHEMA)
    responses = messages.groupBy("owner").applyInArrow(
        _mark_duplicate_fingerprints, _MESSAGE_SCHEMA
    )
    responses.repartition("sender").write.partitionBy("sender").parquet(mailbox)

    hashed_texts = texts.withColumn("text_sha256", sha2("text", 256))
    partial_groups = materialize(
        hashed_texts.mapInArrow(
            partial(_group_duplicate_candidates, mailbox=mailbox, span=span),
            _CANDIDATE_GROUP_SCHEMA,
        )
    )
    partial_groups = partial_groups.withColumns(
        {
            "keep_id": array_max("doc_ids"),
            "group_size": F.size("doc_ids").cast("bigint"),
        }
    )
    candidates = partial_groups.where("text IS NOT NULL")
    groups = candidates.groupBy("text").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )
    verified = lookup(candidates.drop("keep_id", "group_size"), groups, ["text"])
    return (
        verified.unionByName(partial_groups.where("text IS NULL"))
        .withColumn("doc_id", explode("doc_ids"))
        .selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "doc_id <=> keep_id AS kept",
            "text_sha256",
        )
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """Keep exactly one row per text, with all columns, even if ids are null or duplicated."""
    digest = col("text_sha256")
    dedup_results = find_duplicates(docs).withColumns({"mark": digest, "group": digest})
    return keep_representatives(docs, dedup_results, sha2("text", 256))


def _buffer_fingerprints(
    batches: Iterator[pa.RecordBatch], load: int
) -> Iterator[np.ndarray]:
    """Yield fingerprints in chunks of at least ``load``, followed by any remainder."""
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch["fingerprint"].to_numpy())
        if (size := size + batch.num_rows) >= load:
            yield np.concatenate(buffer)
            buffer, size = [], 0
    if size:
        yield np.concatenate(buffer)


def _encode_shard_messages(
    batches: Iterator[pa.RecordBatch], span: int, load: int
) -> Iterator[pa.RecordBatch]:
    """Encode each chunk as one message per shard. Duplicates in a chunk are sent once, flagged."""
    sender = TaskContext.get().partitionId()
    for chunk in _buffer_fingerprints(batches, load):
        fingerprints, counts = np.unique(chunk, return_counts=True)
        shard_ids, starts = np.unique(fingerprints // span, return_index=True)
        shard_slices = [
            slice(*bounds) for bounds in pairwise([*starts, len(fingerprints)])
        ]
        yield pa.record_batch(
            {
                "sender": np.full(len(shard_ids), sender, np.int32),
                "owner": shard_ids,
                "code": [
                    golomb.encode(fingerprints[shard_slice] % span)
                    for shard_slice in shard_slices
                ],
                "repeated": [
                    np.packbits(counts[shard_slice] > 1).tobytes()
                    for shard_slice in shard_slices
                ],
            }
        )


def _mark_duplicate_fingerprints(messages: pa.Table) -> pa.Table:
    """Flag every fingerprint that occurs more than once across one shard's messages."""
    values, is_duplicate, sizes = _decode_messages(messages)
    _, inverse_indices = np.unique(values, return_inverse=True)
    is_duplicate = (
        np.bincount(inverse_indices, weights=1 + is_duplicate)[inverse_indices] > 1
    )
    bitmaps = [
        np.packbits(is_duplicate[start:end]).tobytes()
        for start, end in pairwise(sizes_to_offsets(sizes))
    ]
    return messages.drop_columns("repeated").append_column(
        "repeated", pa.array(bitmaps)
    )


def _decode_messages(messages: pa.Table) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Return the concatenated values, their duplicate flags, and the value count per message."""
    values = [golomb.decode(encoded) for encoded in messages["code"].to_pylist()]
    duplicate_flags = [
        np.unpackbits(np.frombuffer(bitmap, np.uint8), count=len(message_values))
        for bitmap, message_values in zip(messages["repeated"].to_pylist(), values)
    ]
    return (
        np.concatenate(values),
        np.concatenate(duplicate_flags).view(bool),
        list(map(len, values)),
    )


def _cleared(mailbox: str, span: int) -> np.ndarray:
    """Read this partition's responses and return the fingerprints confirmed globally unique."""
    partition_dir = f"{mailbox}/sender={TaskContext.get().partitionId()}"
    if not files.exists(partition_dir):
        return np.empty(0, np.int64)
    filesystem, path = files.resolve_filesystem(partition_dir)
    responses = pq.read_table(
        path, filesystem=filesystem, partitioning=None, use_threads=False
    )
    values, is_duplicate, sizes = _decode_messages(responses)
    return (np.repeat(responses["owner"].to_numpy(), sizes) * span + values)[
        ~is_duplicate
    ]


def _group_duplicate_candidates(
    batches: Iterator[pa.RecordBatch], mailbox: str, span: int
) -> Iterator[pa.RecordBatch]:
    """Null out the text of unique rows, and group the remaining rows of each batch by text.

    A row skips comparison only if its fingerprint is confirmed unique. If Spark has partitioned the
    rows differently since the exchange, more texts are compared but the result is the same.
    """
    unique_fingerprints = np.sort(_cleared(mailbox, span))
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        is_unique = unique_fingerprints.searchsorted(
            fingerprints
        ) < unique_fingerprints.searchsorted(fingerprints, side="right")
        unique_rows = batch.drop_columns("text").filter(is_unique)
        yield pa.record_batch(
            {
                "text": pa.nulls(len(unique_rows), batch["text"].type),
                "text_sha256": unique_rows["text_sha256"],
                "doc_ids": pa.ListArray.from_arrays(
                    np.arange(len(unique_rows) + 1), unique_rows["doc_id"]
                ),
            }
        )
        grouped = pa.table(batch.filter(~is_unique)).group_by(
            ["text", "text_sha256"], use_threads=False
        )
        for group_batch in grouped.aggregate([("doc_id", "list")]).to_batches():
            yield pa.record_batch(
                group_batch.columns, names=["text", "text_sha256", "doc_ids"]
            )
