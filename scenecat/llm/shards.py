"""Sharded tables that are shuffled once into the shared directory and read directly by tasks."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod

from scenecat import files
from scenecat.sinks.store import Workspace


@dataclass(frozen=True)
class Shards:
    """A Parquet dataset in a new ``folder``, partitioned into ``count`` shard subdirectories."""

    folder: str
    count: int

    @classmethod
    def write(
        cls, df: DataFrame, key_col: str, num_shards: int, compression: str = "zstd"
    ) -> "Shards":
        """Write ``df`` partitioned by the integer column ``key_col`` modulo ``num_shards``."""
        shards = cls(Workspace(df.sparkSession).location, num_shards)
        sharded_df = df.withColumn("shard", pmod(key_col, lit(num_shards)).cast("int"))
        writer = sharded_df.repartitionById(num_shards, "shard").write.partitionBy(
            "shard"
        )
        writer.parquet(shards.folder, compression=compression)
        return shards

    def read(self, shard_id: int) -> pa.Table | None:
        """Read one shard as an Arrow table, or return None if it is empty."""
        filesystem, path = files.resolve_filesystem(f"{self.folder}/shard={shard_id}")
        tables = []
        for entry in filesystem.get_file_info(
            fs.FileSelector(path, allow_not_found=True)
        ):
            if entry.extension == "parquet":
                with pq.ParquetFile(entry.path, filesystem=filesystem) as parquet_file:
                    tables.append(parquet_file.read(use_threads=False))
        return pa.concat_tables(tables) if tables else None

    def discard(self) -> None:
        """Delete the directory created by ``write``."""
        filesystem, path = files.resolve_filesystem(self.folder)
        filesystem.delete_dir(path)


def map_shards(
    spark: SparkSession,
    shard_ids: range,
    func: Callable[[int], Iterator[pa.Table]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each shard id in a separate task and return the combined rows."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard_id in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            for table in func(shard_id):
                yield from table.to_batches()
        pa.default_memory_pool().release_unused()

    shard_ids_df = spark.range(
        shard_ids.start, shard_ids.stop, shard_ids.step, len(shard_ids)
    )
    return shard_ids_df.mapInArrow(process_partition, schema)


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but backed by Parquet, which is far more compact for narrow rows."""
    path = Workspace(df.sparkSession).location
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
