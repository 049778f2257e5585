"""Spark session configuration and helpers for checkpointing, repartitioning and concurrency."""

import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

SHARED_DIR_SETTING = "spark.checkpoint.dir"

# Keyed state with timers requires the RocksDB state store.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# These settings do not affect results; they only improve speed or resource usage on large runs.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **STATE_STORE_SETTINGS,
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.dataFrameQueryContext.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Disable per-session class loaders so that streaming and batch jobs share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    app_name: str = "scenecat",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def state_session(spark: SparkSession, num_partitions: int) -> SparkSession:
    """Create a separate session for a stream with timers, leaving the caller's config unchanged."""
    session = spark.newSession()
    for key, value in {
        **STATE_STORE_SETTINGS,
        "spark.sql.shuffle.partitions": num_partitions,
    }.items():
        session.conf.set(key, value)
    return session


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    A single-machine session without the setting gets a temporary folder. A cluster must name one.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_DIR_SETTING, None)
    active_dir = sc.getCheckpointDir()
    if configured_dir and (
        active_dir is None
        or urlsplit(configured_dir).path.rstrip("/") not in active_dir
    ):
        sc.setCheckpointDir(configured_dir)
    elif active_dir is None:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                f"Set {SHARED_DIR_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="scenecat-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so it is computed once and survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def repartition_across_cores(
    df: DataFrame, *keys: Column | str, tasks: int | None = None
) -> DataFrame:
    """Repartition by ``keys`` across all cores, before work that is expensive for its input size.

    AQE sizes partitions by bytes and would coalesce such rows into a few slow tasks. Spark skips
    this shuffle if the previous one used the same keys; pass a hash of the keys to force it.
    """
    spark = df.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        tasks or max(num_partitions, spark.sparkContext.defaultParallelism), *keys
    )


@contextmanager
def in_background(
    spark: SparkSession, *steps: Callable[[], Any]
) -> Iterator[list[Future]]:
    """Run ``steps`` in background threads; on exit, wait for them and propagate any exception."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        yield futures
    for future in futures:
        future.result()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent ``steps`` concurrently on the cluster and return their results in order."""
    with in_background(spark, *steps) as futures:
        return [future.result() for future in futures]
