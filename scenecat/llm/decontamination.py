"""Detect benchmark contamination in training texts, using spaced seeds to tolerate substitutions.

A seed hashes the words at a mask's 1 positions and ignores those at its 0 positions. Benchmark and
corpus seeds are joined, and each hit is verified by aligning the full item with the document at
that position. A Bloom filter removes nearly all corpus seeds before the join.

An item matches if at least 13 of any 16 consecutive words match. The masks are lossless for this
threshold: any three substitutions leave at least one seed intact (Kucherov, Noé and Roytberg,
*Multiseed lossless filtration*, 2005). Items of 13 to 15 words allow two mismatches, items of 10 to
12 allow one, and shorter items must match exactly. An item too short for every mask gets a
contiguous mask of its own length. A hit also counts if at least half of the item's words, and no
fewer than 13, match.

Hits at consecutive words produce the same alignment, so only the first of each run is generated.
The cost of a repetitive text is therefore proportional to its length, not to its length times the
item's. Each candidate is verified against a document window at most a few times the item's length.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    explode,
    expr,
    monotonically_increasing_id,
    struct,
)

from scenecat.functions.evaluation import once
from scenecat.llm.arrays import hash_combine, sizes_to_offsets
from scenecat.llm.bloom import BloomFilter
from scenecat.llm.documents import select_id_and_text, exclude_keys
from scenecat.llm.words import BLOCK_BYTES, Words, map_blocks
from scenecat.operators.skew import lookup, many_to_many_join
from scenecat.session import materialize

SEED_MASKS = ("11110111", "1100111011", "11110100101", "110100010111")
WINDOW_WORDS = 16
MIN_MATCHING_WORDS = 13

_SEED_WORDS = 7
_SHORT_LENGTHS = range(1, min(map(len, SEED_MASKS)))
_FILTER_ERROR_RATE = 1e-7

# A Bloom filter sized for at least this many seeds is sparse, so one probe rejects most non-members.
_MIN_FILTER_SEEDS = 1 << 18

# An item's stride is the smallest power of four that is at least 64 and at least its word count.
_STRIDE = "shiftleft(1L, 2 * int(greatest(ceil(length(bin(size(words) - 1)) / 2), 3)))"


def find_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return one row per occurrence of a ``benchmark`` (item_id, text) item in a document.

    The columns are ``doc_id``, ``item_id``, ``first_word`` (the zero-based index of the document's
    first matching word), ``agreeing_words`` and ``item_words``. Case and punctuation are ignored.
    Null and empty texts never match, but a single-word item matches every occurrence of that word.
    Null ids are preserved, duplicate rows are reported once, other columns are ignored, and empty
    input gives an empty result. Long texts are not split and need about 20x their size in memory.
    """
    return _find_text_overlaps(select_id_and_text(docs), benchmark)


def report_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the longest overlap for every row.

    The overlap's ``item_id`` and ``agreeing_words`` are null and 0 for a clean document. Ties are
    broken by the smallest ``item_id``. Rows with the same id, including null, get the same result.
    """
    best_item_id = F.min(struct(-col("agreeing_words"), "item_id"))["item_id"]
    overlaps = find_overlaps(docs, benchmark).groupBy(col("doc_id").alias("found_id"))
    overlaps = overlaps.agg(
        count_distinct(struct("item_id")).alias("n_items"),
        best_item_id.alias("item_id"),
        F.max("agreeing_words").alias("agreeing_words"),
    )
    joined = select_id_and_text(docs).join(
        overlaps, expr("doc_id <=> found_id"), "left"
    )
    return joined.fillna(0, ["n_items", "agreeing_words"]).selectExpr(
        "doc_id", "n_items > 0 AS contaminated", "n_items", "item_id", "agreeing_words"
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop rows that overlap the benchmark, preserving all columns.

    A clean row is kept even if it shares its id with a contaminated row.
    """
    row_key = expr("struct(bigint(doc_id) AS id, xxhash64(string(text)) AS digest)")
    texts = select_id_and_text(docs).withColumn("doc_id", row_key)
    return exclude_keys(
        docs,
        row_key,
        materialize(_find_text_overlaps(texts, benchmark).select("doc_id")),
    )


def _find_text_overlaps(texts: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Implement ``find_overlaps`` for (doc_id, text) rows, where ``doc_id`` may be of any type."""
    items = _extract_seeds(
        benchmark.selectExpr("item_id", "string(text) AS text").distinct(), "item"
    )
    item_seeds = items.selectExpr("item", "inline(seeds)")
    filter_capacity, short_lengths, strides = items.selectExpr(
        f"greatest(sum(size(seeds)), {_MIN_FILTER_SEEDS})",
        f"collect_set(size(words)) FILTER (WHERE size(words) < {_SHORT_LENGTHS.stop})",
        f"collect_set({_STRIDE})",
    ).first()
    seed_filter = BloomFilter.of(
        item_seeds.select("seed"), filter_capacity, _FILTER_ERROR_RATE
    )

    candidate_docs = _extract_seeds(texts, "doc", seed_filter, short_lengths)
    alignments = _find_first_seed_matches(
        candidate_docs.selectExpr("doc", "inline(seeds)"), item_seeds
    ).distinct()
    passages = items.selectExpr(
        "item", "item_id", "words AS passage", f"{_STRIDE} AS stride"
    )
    alignments = lookup(alignments, passages, ["item"]).withColumn(
        "origin", expr("greatest(shift, 0) DIV stride * stride")
    )
    windows = _windows(candidate_docs, strides)
    return _verify_candidates(
        lookup(alignments, windows, ["doc", "stride", "origin"])
    ).distinct()


def _find_first_seed_matches(doc_seeds: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Return ``doc``, ``item`` and ``shift`` for seed matches whose ``previous`` seeds differ."""
    grouped_seeds = item_seeds.groupBy(
        "item", "seed", col("previous").alias("item_previous")
    )
    grouped_seeds = materialize(
        grouped_seeds.agg(collect_list("place").alias("item_places"))
    )
    hits = many_to_many_join(doc_seeds, grouped_seeds, ["seed"])
    first_hits = hits.where("(previous = item_previous) IS NOT TRUE")
    exploded_hits = first_hits.withColumn("item_place", explode("item_places"))
    return exploded_hits.selectExpr("doc", "item", "place - item_place AS shift")


def _windows(candidate_docs: DataFrame, strides: Sequence[int]) -> DataFrame:
    """Slice two strides of ``words`` at each ``origin`` whose window could contain a match."""
    origins_sql = """array_distinct(flatten(transform(seeds.place, place -> array(
        greatest(place DIV stride - 1, 0) * stride, place DIV stride * stride))))"""
    window_sql = """named_struct('stride', stride, 'origin', origin,
        'words', slice(words, int(origin + 1), int(2 * stride)))"""
    strides_sql = f"cast(array({', '.join(map(str, strides))}) AS array<bigint>)"
    windows_sql = f"flatten(transform({strides_sql}, stride -> transform({origins_sql}, origin -> {window_sql})))"
    return candidate_docs.selectExpr("doc", "doc_id", f"inline({windows_sql})")


def _extract_seeds(
    texts: DataFrame,
    row_id_col: str,
    seed_filter: BloomFilter | None = None,
    short_lengths: Sequence[int] = _SHORT_LENGTHS,
) -> DataFrame:
    """Return the id, ``words``, ``seeds`` and a unique row id for rows with a qualifying seed.

    Seeds must pass ``seed_filter`` if one is given. Otherwise the rows are treated as benchmark
    items, and a contiguous mask applies only to items of exactly its length.
    """
    masks = [*SEED_MASKS, *("1" * length for length in short_lengths)]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_extract_batch_seeds(batch, seed_filter, masks) for batch in batches)

    id_col, id_type = texts.dtypes[0]
    seed_type = "struct<seed: bigint, place: int, previous: bigint>"
    schema = f"{id_col} {id_type}, words array<int>, seeds array<{seed_type}>"
    with_seeds = map_blocks(texts, process_batches, schema, BLOCK_BYTES)
    return materialize(with_seeds.withColumn(row_id_col, monotonically_increasing_id()))


def _extract_batch_seeds(
    batch: pa.RecordBatch, seed_filter: BloomFilter | None, masks: Sequence[str]
) -> pa.RecordBatch:
    words = Words.alphanumeric(batch["text"])
    hashes = words.hashes()
    seed_records = []
    for mask in masks:
        salt, count = int(mask, 2), max(len(hashes) - len(mask) + 1, 0)
        seeds = hash_combine(
            salt, *(hashes[i : i + count] for i, bit in enumerate(mask) if bit == "1")
        )
        starts = seed_filter.passing(seeds) if seed_filter else np.arange(count)
        row_indices = np.searchsorted(words.offsets, starts, side="right") - 1
        is_valid = starts + len(mask) <= words.offsets[row_indices + 1]
        if not seed_filter and mask not in SEED_MASKS:
            is_valid &= words.counts[row_indices] == len(mask)
        seeds = seeds.view(np.int64)
        seed_records.append(
            np.array([row_indices, starts, seeds[starts], seeds[starts - 1]])[
                :, is_valid
            ]
        )
    seed_records = np.hstack(seed_records)
    row_indices, starts, seeds, previous = seed_records[
        :, np.argsort(seed_records[0], kind="stable")
    ]

    selected_rows, seed_counts = np.unique(row_indices, return_counts=True)
    positions = (starts - words.offsets[row_indices]).astype(np.int32)
    previous = pa.array(previous, mask=positions == 0)
    seed_structs = pa.StructArray.from_arrays(
        [seeds, positions, previous], ["seed", "place", "previous"]
    )
    return pa.record_batch(
        {
            batch.schema.names[0]: batch[0].take(selected_rows),
            "words": pa.ListArray.from_arrays(
                words.offsets, hashes.astype(np.int32)
            ).take(selected_rows),
            "seeds": pa.ListArray.from_arrays(
                sizes_to_offsets(seed_counts), seed_structs
            ),
        }
    )


def _verify_candidates(alignments: DataFrame) -> DataFrame:
    """Keep alignments whose ``passage`` matches the document at word offset ``shift``.

    ``words`` holds the document window that starts at word offset ``origin``.
    """
    word_matches = expr(
        "transform(passage, (word, i) -> word <=> get(words, shift - origin + i))"
    )
    window_size_sql = f"least({WINDOW_WORDS}, size(agrees))"
    min_mismatches_sql = f"""array_min(transform(sequence(1, size(agrees) - {window_size_sql} + 1),
        start -> size(array_remove(slice(agrees, start, {window_size_sql}), true))))"""
    compared = alignments.select(
        "doc_id", "item_id", "shift", once(word_matches).alias("agrees")
    )
    scored = compared.selectExpr(
        "doc_id",
        "item_id",
        "shift + array_position(agrees, true) - 1 AS first_word",
        "size(array_remove(agrees, false)) AS agreeing_words",
        "size(agrees) AS item_words",
        f"{min_mismatches_sql} <= greatest({window_size_sql} - {_SEED_WORDS}, 0) DIV 3 AS dense",
    )
    meets_coverage_sql = (
        f"agreeing_words >= greatest({MIN_MATCHING_WORDS}, item_words / 2)"
    )
    return scored.where(f"dense OR {meets_coverage_sql}").drop("dense")
