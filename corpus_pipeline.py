"""Five-stage pipeline that turns crawled documents into packed training sequences.

Each stage takes a session, the remaining documents and the table directory. Every stage except the
last returns the retained documents with all their columns. Null texts are treated as empty, a null
id is treated like any other id, and empty input produces empty output. No stage truncates long
texts; processing a text takes about twenty times its size in memory.
"""

from pyspark.sql import DataFrame, SparkSession

from scenecat.llm import decontamination, exact_dedup, queries, simhash, toxicity
from scenecat.llm.documents import read_table
from scenecat.sinks.store import Workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic by a model trained on the labelled documents in ``sf_dir``."""
    model = queries.train_toxicity_model(spark, sf_dir)
    return toxicity.drop_toxic(docs, model, queries.TOXICITY_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the largest id. Duplicate rows collapse into one."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each connected component of SimHashes within Hamming distance 4."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens of all documents into sequences and return one row per document segment."""
    return queries.build_packing_manifest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each stage's output to Parquet.

    Pass the same ``work_dir`` again to resume after the last completed stage.
    """
    workspace = Workspace(spark, work_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table = workspace.table(name)
        docs = (
            table.read()
            if table.exists()
            else table.replace(stage(spark, docs, sf_dir))
        )
    return docs
