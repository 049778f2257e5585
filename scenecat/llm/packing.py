"""Pack tokenized documents into training sequences using cutting-stock patterns.

Each document is split into full-length pieces and one shorter remainder. Only the histogram of
piece lengths is collected to the driver. ``cutting_stock`` turns it into patterns, and each piece
is assigned a position based on its rank among pieces of the same length. Pieces that are left over
after rounding, or that fit no low-padding pattern, are concatenated and split again at sequence
boundaries.
"""

import os
from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    collect_list,
    expr,
    monotonically_increasing_id,
    struct,
)

from scenecat.llm import cutting_stock
from scenecat.llm.arrays import explode_indices, sizes_to_offsets
from scenecat.llm.documents import select_id_and_text
from scenecat.llm.tokenizing import WordEncoder, validate_byte_level_tokenizer
from scenecat.llm.words import map_blocks
from scenecat.operators.ranking import number_rows
from scenecat.operators.skew import broadcast_if_small
from scenecat.session import materialize
from scenecat.sinks.store import Workspace

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Token ids are stored as little-endian unsigned integers of this many bytes.
ID_BYTES = 4


class _PlacementRun(NamedTuple):
    """Placement of a rank range of equal-length pieces, expressed as global token offsets.

    Pieces are placed in groups of ``copies``, starting at ``place`` and spaced ``stride`` apart.
    """

    length: int
    first_rank: int
    pieces: int
    place: int
    copies: int
    stride: int


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 1024,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per piece.

    Each row has ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``ids``, a zero-based
    ``sequence_id`` and an ``offset``; pieces are contiguous within a sequence. ``eos_id`` is
    appended to every document, so a null or empty text has one token. The tokenizer defaults to
    ``DEFAULT_TOKENIZER`` in the ``TOKENIZER_DIR`` directory. Every row is packed, even with a null
    or duplicate id. Other columns are ignored, and empty input gives empty output. Long texts are
    tokenized in one pass and need about 20x their size in memory.
    """
    path = tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    validate_byte_level_tokenizer(tokenizer_json)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = WordEncoder(tokenizer_json)
        return (
            _tokenize_and_chunk(batch, encoder, capacity, eos_id) for batch in batches
        )

    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    return pack_pieces(
        map_blocks(select_id_and_text(docs), tokenize_batches, schema), capacity
    )


def pack_pieces(
    pieces_df: DataFrame, capacity: int, max_padding: float = 0.02
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    ``max_padding`` caps the padding fraction of every sequence except the last. When it is 1, only
    pieces left over after rounding can be split again. The pattern search stops once the possible
    improvement is less than one sequence. Pieces of equal length are placed in order of ``doc_id``,
    then ``start``, then storage order.
    """
    spark = pieces_df.sparkSession
    # Token ids take half as much space in compressed Parquet as in a checkpoint.
    staging_path = Workspace(spark).path("pieces")
    indexed_df = pieces_df.withColumn("piece", monotonically_increasing_id())
    indexed_df.write.parquet(staging_path, compression="zstd")
    staged_df = spark.read.schema(indexed_df.schema).parquet(staging_path)

    demand = dict(staged_df.groupBy("length").count().collect())
    runs = [run._asdict() for run in _plan_placements(demand, capacity, max_padding)]
    plan_schema = pa.schema(dict.fromkeys(_PlacementRun._fields, pa.int64()))
    plan_df = spark.createDataFrame(pa.Table.from_pylist(runs, plan_schema))
    order_cols = ["doc_id", "start", "piece"]
    ranked_df = number_rows(
        staged_df.select("length", *order_cols), ["length"], order_cols
    )
    # The plan is small enough to broadcast: one run per length in each pattern, and no more
    # patterns than lengths.
    joined_df = ranked_df.join(broadcast(plan_df), "length")
    joined_df = joined_df.withColumn("turn", expr("position - first_rank"))
    placements_df = joined_df.where("turn >= 0 AND turn < pieces").selectExpr(
        "piece",
        "place + (turn DIV copies) * stride + (turn % copies) * length AS place",
    )
    return _assign_sequence_offsets(
        staged_df.join(broadcast_if_small(materialize(placements_df)), "piece"),
        capacity,
    )


def assemble_sequences(packed_df: DataFrame, capacity: int = 1024) -> DataFrame:
    """Return one row per sequence with zero-padded ``ids``, ``tokens`` and ``piece_offsets``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "ids"))).alias("parts")
    grouped_df = packed_df.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("tokens")
    )
    padded_size_sql = f"{ID_BYTES} * int(if(bit_count(tokens) = 1, tokens, {capacity}))"
    concat_ids_sql = (
        "aggregate(parts.ids, binary(''), (head, ids) -> concat(head, ids))"
    )
    return grouped_df.selectExpr(
        "sequence_id",
        f"rpad({concat_ids_sql}, {padded_size_sql}) AS ids",
        "tokens",
        "parts.offset AS piece_offsets",
    )


def _tokenize_and_chunk(
    batch: pa.RecordBatch, encoder: WordEncoder, capacity: int, eos_id: int
) -> pa.RecordBatch:
    ids, offsets = encoder.encode(batch["text"])
    ids = np.insert(ids, offsets[1:], eos_id).astype(f"<u{ID_BYTES}", copy=False)
    doc_lengths = np.diff(offsets) + 1
    doc_idx, piece_idx = explode_indices(-(-doc_lengths // capacity))
    piece_lengths = np.minimum(doc_lengths[doc_idx] - piece_idx * capacity, capacity)
    byte_offsets = pa.py_buffer(
        (ID_BYTES * sizes_to_offsets(piece_lengths)).astype(np.int32)
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_idx),
            "start": piece_idx * capacity,
            "length": piece_lengths,
            "doc_tokens": doc_lengths[doc_idx],
            "ids": pa.Array.from_buffers(
                pa.binary(), len(doc_idx), [None, byte_offsets, pa.py_buffer(ids)]
            ),
        }
    )


def _plan_placements(
    demand: Mapping[int, int], capacity: int, max_padding: float
) -> Iterator[_PlacementRun]:
    padding = cutting_stock.padding_by_fill(capacity)
    low_padding_patterns = [
        (pattern, num_sequences)
        for pattern, num_sequences in cutting_stock.solve_lp_relaxation(
            demand, capacity, tolerance=capacity
        )
        if padding[cutting_stock.count_pattern_tokens(pattern)]
        <= max_padding * capacity
    ]
    placed_counts, start = Counter(), 0
    for pattern, num_sequences in cutting_stock.round_solution(
        low_padding_patterns, demand
    ):
        offset = start
        for length, copies in pattern.items():
            yield _PlacementRun(
                length,
                placed_counts[length],
                num_sequences * copies,
                offset,
                copies,
                capacity,
            )
            placed_counts[length] += num_sequences * copies
            offset += length * copies
        start += num_sequences * capacity
    for length, remaining in sorted((Counter(demand) - placed_counts).items()):
        yield _PlacementRun(length, placed_counts[length], remaining, start, 1, length)
        start += remaining * length


def _assign_sequence_offsets(placed_df: DataFrame, capacity: int) -> DataFrame:
    """Map global offsets to ``sequence_id`` and ``offset``, splitting pieces at sequence ends."""
    head_length = f"least(length, {capacity} - place % {capacity})"
    split_sql = f"stack(2, 0L, {head_length}, {head_length}, length - {head_length}) AS (skipped, taken)"
    return (
        placed_df.selectExpr("*", split_sql)
        .where("taken > 0")
        .selectExpr(
            "doc_id",
            "start + skipped AS start",
            "taken AS length",
            f"substring(ids, int(skipped) * {ID_BYTES} + 1, int(taken) * {ID_BYTES}) AS ids",
            "doc_tokens",
            f"(place + skipped) DIV {capacity} AS sequence_id",
            f"(place + skipped) % {capacity} AS offset",
        )
    )
