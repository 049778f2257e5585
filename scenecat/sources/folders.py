"""Read standalone files into DataFrames that match the input table schemas.

Files are listed and read on the executors. Empty files still produce a row, so they are
quarantined instead of silently skipped.
"""

from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime
from os import PathLike

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, substring_index, xxhash64
from pyspark.sql.types import StructType

from scenecat import files
from scenecat.session import repartition_across_cores
from scenecat.sources.inventory import scan_folder

Paths = str | PathLike | Sequence[str | PathLike]

# A task emits a record batch once the buffered file contents reach this size.
_BATCH_BYTES = 4 << 20


def read_configs(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read files, or ``.json`` files under folders, as ``request_configs`` rows plus ``path``."""
    return read_files_by_path(_find(spark, paths, "json")).selectExpr(
        "xxhash64(path) AS request_id",
        "modified_at AS submitted_at",
        "string(content) AS config",
        "path",
    )


def read_responses(
    spark: SparkSession, paths: Paths, service: str, target: str
) -> DataFrame:
    """Read JSON bodies for one service and collection or dataset as ``search_responses`` rows."""
    return read_files_by_path(_find(spark, paths, "json")).select(
        xxhash64("path").alias("response_id"),
        lit(service).alias("service"),
        lit(target).alias("target"),
        col("modified_at").alias("received_at"),
        lit(None).cast("int").alias("http_status"),
        col("content").cast("string").alias("body"),
    )


def read_uploads(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read the ``.shp`` and ``.prj`` files under the given folders as ``aoi_files`` rows."""
    return read_files_by_path(_find(spark, paths, "shp", "prj")).select(
        "path", "content"
    )


def read_files_by_path(paths_df: DataFrame) -> DataFrame:
    """Read ``content`` and ``modified_at`` for each distinct ``path``, skipping missing files."""
    distinct_paths = repartition_across_cores(
        paths_df.select("path").dropna().distinct(), xxhash64("path")
    )
    return with_file_contents(distinct_paths).where("content IS NOT NULL")


def with_file_contents(df: DataFrame) -> DataFrame:
    """Add ``content`` and ``modified_at`` for each row's ``path``; null if the file is missing."""
    content_schema = StructType.fromDDL("content binary, modified_at timestamp")
    return df.mapInArrow(_read_batches, StructType([*df.schema, *content_schema]))


def _find(spark: SparkSession, paths: Paths, *extensions: str) -> DataFrame:
    """Return the ``path`` of each given file, expanding folders to files with ``extensions``."""
    input_paths = [paths] if isinstance(paths, str | PathLike) else paths
    locations = [
        files.qualify_path(spark, str(path)).removeprefix("file:")
        for path in input_paths
    ]
    if missing := [location for location in locations if not files.exists(location)]:
        raise FileNotFoundError(", ".join(missing))
    file_paths = [
        location for location in locations if files.get_file_info(location).is_file
    ]
    paths_df = spark.createDataFrame(
        pa.table({"path": pa.array(file_paths, pa.string())})
    )
    for folder in set(locations) - set(file_paths):
        listing = scan_folder(spark, folder)
        matches = listing.where(substring_index("rel_path", ".", -1).isin(*extensions))
        paths_df = paths_df.union(
            matches.select(concat(lit(f"{folder.rstrip('/')}/"), "rel_path"))
        )
    return paths_df


def _read_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        contents, mtimes, buffered_bytes = [], [], 0
        for end, location in enumerate(batch["path"].to_pylist(), start=1):
            content, modified_at = (
                (None, None) if location is None else _read_file(location)
            )
            contents.append(content)
            mtimes.append(modified_at)
            buffered_bytes += len(content or b"")
            if buffered_bytes >= _BATCH_BYTES or end == len(batch):
                yield (
                    batch.slice(end - len(contents), len(contents))
                    .append_column("content", pa.array(contents, pa.binary()))
                    .append_column(
                        "modified_at", pa.array(mtimes, pa.timestamp("us", "UTC"))
                    )
                )
                contents, mtimes, buffered_bytes = [], [], 0


def _read_file(location: str) -> tuple[bytes | None, datetime | None]:
    try:
        filesystem, path = files.resolve_filesystem(location)
        content = files.read_bytes(filesystem, path)
    except ValueError:
        return None, None
    return content, None if content is None else filesystem.get_file_info(path).mtime
