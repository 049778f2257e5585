"""Read corpus tables, split them into folds, and apply filtering and deduplication results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, crc32, min_by, struct

from scenecat.operators.skew import broadcast_if_small, lookup
from scenecat.session import materialize

_ID_AND_TEXT = ("bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.selectExpr(*_ID_AND_TEXT)


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``.

    Null ids belong to no fold.
    """
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def exclude_keys(docs: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Drop rows whose ``key`` is in the first column of ``excluded_keys`` (null-safe anti join)."""
    return _join_on_keys(docs, key, excluded_keys, "left_anti")


def keep_representatives(
    docs: DataFrame, dedup_results: DataFrame, signature: Column
) -> DataFrame:
    """Return one row of ``docs`` per duplicate group, preserving all columns.

    ``dedup_results`` has ``doc_id``, ``mark``, ``group`` and ``kept`` for every row. Rows with the
    same id, including null, are disambiguated by recomputing ``mark`` from ``text`` using
    ``signature``. If several of them are kept for one group, the smallest text breaks the tie.
    """
    doc_id = col("doc_id")
    id_stats = dedup_results.groupBy(doc_id).agg(
        F.max("kept").alias("kept"), count("*").alias("rows")
    )
    affected_ids = materialize(id_stats.where("NOT kept OR rows > 1"))
    unaffected_docs = exclude_keys(docs, doc_id, affected_ids)
    ambiguous_ids = affected_ids.where("kept")
    if ambiguous_ids.isEmpty():
        return unaffected_docs
    candidates = _join_on_keys(docs, doc_id, ambiguous_ids, "left_semi")
    candidates = candidates.selectExpr(*_ID_AND_TEXT, "struct(*) AS whole").withColumn(
        "mark", signature
    )
    row_key = struct("doc_id", "mark").alias("identity")
    kept_keys = _join_on_keys(
        dedup_results.where("kept"), doc_id, ambiguous_ids, "left_semi"
    )
    kept_keys = kept_keys.select(row_key, "group").distinct()
    kept_rows = lookup(
        candidates.select(row_key, "text", "whole"), kept_keys, ["identity"]
    )
    representatives = kept_rows.groupBy("group").agg(
        min_by("whole", "text").alias("whole")
    )
    return unaffected_docs.union(representatives.select("whole.*"))


def _join_on_keys(df: DataFrame, key: Column, keys: DataFrame, how: str) -> DataFrame:
    join_keys = broadcast_if_small(keys.select(keys[0].alias("listed")))
    return df.join(join_keys, key.eqNullSafe(join_keys["listed"]), how)
