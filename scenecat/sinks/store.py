"""Parquet tables with atomic commits, and the job workspace that stores them."""

import json
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager
from functools import lru_cache, partial
from typing import NamedTuple

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, max_by, struct
from pyspark.sql.types import StructType

from scenecat import files
from scenecat.operators.layouts import Layout
from scenecat.operators.runtime_filter import build_bloom_filter
from scenecat.session import in_background, get_shared_dir, run_concurrently

# Compaction is considered at this interval of upserts, but runs only if they are at least as large
# as the data it would rewrite. This keeps its cost within that of the upserts themselves.
MAX_PENDING_UPSERTS = 16

# Optional upsert column holding the partition of the row being replaced, or "" for an insert. It
# saves compaction from scanning the table for that row. The column is hidden from readers.
PREVIOUS_PARTITION_COLUMN = "former_partition"

_COMMIT_MARKER_PATTERN = re.compile(r"(\d+)-(whole|changes)-\w+\.json")
_WRITE_ID_COLUMN = "written_by"


class _Commit(NamedTuple):
    number: int
    whole: bool
    folder: str


class StoredTable:
    """A single-writer table with atomic writes and snapshot reads.

    Each write goes to a new Parquet directory and is committed by a marker file next to it, so an
    interrupted write leaves the table readable. An upsert writes only the changed rows. Nothing is
    ever deleted; ``obsolete_folders`` lists what a retention job may remove.

    With a ``layout``, the marker maps each partition to the write that holds it, so unchanged
    partitions are not rewritten. Readers need no layout and still get its derived columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: Sequence[str] = (),
        layout: Layout | None = None,
    ):
        self.spark = spark
        self.location = files.qualify_path(spark, str(location)).rstrip("/")
        self.key = list(key)
        self.layout = layout
        self._system, self._path = files.resolve_filesystem(self.location)
        # Cache the base snapshot: listing many partitions is slow, and commits are immutable.
        self._base = lru_cache(maxsize=1)(self._load)

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return bool(self._writes())

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current snapshot, optionally filtered to the given ``keys``.

        Later writes do not affect the DataFrame.
        """
        commits = self._current_writes()
        if not commits:
            raise FileNotFoundError(f"no table has been written at {self.location}")

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return df if keys is None else df.join(keys, keys.columns, "left_semi")

        base = filter_by_keys(self._base(commits[0]))
        if len(commits) == 1:
            return base
        key = self._description(commits[-1])["key"]
        # Commit directories are numbered, so paths sort in write order.
        upserts = filter_by_keys(
            self._load(*commits[1:]).withColumn("_file", col("_metadata.file_path"))
        )
        latest_row = max_by(struct(*base.columns), "_file").alias("last")
        changes = upserts.groupBy(*key).agg(latest_row).select("last.*")
        join_condition = [base[name].eqNullSafe(changes[name]) for name in key]
        return base.join(changes, join_condition, "left_anti").unionByName(changes)

    def note(self) -> object:
        """Return the ``note`` metadata committed with the last upsert, or None."""
        return (
            self._description(self._writes()[-1]).get("note") if self.exists() else None
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self._write(df, "whole")

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the new snapshot."""
        self.overwrite(df)
        return self.read()

    def upsert(self, df: DataFrame, note: object = None) -> None:
        """Insert or replace rows by key. Keys must be unique within ``df``."""
        if not self.key:
            raise ValueError("a table needs a key for upserts")
        self._write(df, "changes" if self.exists() else "whole", note)
        if (len(self._current_writes()) - 1) % MAX_PENDING_UPSERTS == 0:
            self.compact(only_if_cheap=True)

    def compact(self, only_if_cheap: bool = False) -> None:
        """Merge pending upserts into the base snapshot, so that reads are plain scans again.

        With a layout, only the partitions affected by the upserts are rewritten.
        """
        base, *upserts = self._current_writes()
        if not upserts:
            return
        metadata = self._description(base)
        rewrite_filter = lit(True)
        unchanged_partitions = None
        if self.layout and "partitions" in metadata:
            changed_partitions = self._touched_partitions(
                self._base(base), self._load(*upserts)
            )
            rewrite_filter = self.layout.folder().isin(changed_partitions)
            unchanged_partitions = {
                p: path
                for p, path in metadata["partitions"].items()
                if p not in changed_partitions
            }
        replaced_folders = set(self._folders(base)) - set(
            (unchanged_partitions or {}).values()
        )
        if not only_if_cheap or self._bytes(self._folders(*upserts)) >= self._bytes(
            replaced_folders
        ):
            self._write(
                self.read().where(rewrite_filter),
                "whole",
                self.note(),
                unchanged_partitions,
            )

    def obsolete_folders(self) -> list[str]:
        """Return the committed directories that the current snapshot no longer references."""
        unreferenced = set(self._folders(*self._writes())) - set(
            self._folders(*self._current_writes())
        )
        return [f"{self.location}/{folder}" for folder in sorted(unreferenced)]

    def _touched_partitions(self, base: DataFrame, changes: DataFrame) -> set[str]:
        """Return the current and previous partitions of the changed rows."""
        has_previous_partition = PREVIOUS_PARTITION_COLUMN in changes.columns
        previous_partition = (
            col(PREVIOUS_PARTITION_COLUMN)
            if has_previous_partition
            else lit(None).cast("string")
        )
        keys = changes.where(previous_partition.isNull()).select(self.key)
        candidates = base.where(build_bloom_filter(keys))
        previous_rows = candidates.join(
            keys, [candidates[n].eqNullSafe(keys[n]) for n in self.key], "left_semi"
        )
        known_partitions = changes.select(
            explode(array(self.layout.folder(), previous_partition))
        )
        partitions = previous_rows.select(self.layout.folder()).union(known_partitions)
        return {
            partition for (partition,) in partitions.distinct().collect() if partition
        }

    def _write(
        self,
        df: DataFrame,
        kind: str,
        note: object = None,
        unchanged_partitions: Mapping | None = None,
    ) -> None:
        version = max((commit.number for commit in self._writes()), default=0) + 1
        folder = f"{version:08d}-{kind}-{uuid.uuid4().hex[:12]}"
        df = self.layout.derive(df) if self.layout else df
        metadata = {"key": self.key, "schema": df.schema.jsonValue(), "note": note}
        if self.layout and kind == "whole":
            writer = self.layout.writer(df, rewriting=unchanged_partitions is not None)
            # Use a Hive-style partition name so that one scan can read data from many commits.
            writer.parquet(f"{self.location}/{_WRITE_ID_COLUMN}={folder}")
            metadata["partitions"] = dict(
                unchanged_partitions or {}, **self._list(f"{_WRITE_ID_COLUMN}={folder}")
            )
        else:
            df.write.parquet(f"{self.location}/{folder}")
        with files.whole_file(self._system, f"{self._path}/{folder}.json") as marker:
            marker.write(json.dumps(metadata).encode())

    def _list(self, folder: str) -> dict[str, str]:
        """Map each partition under ``folder`` to its path relative to the table root."""
        root = f"{self._path}/{folder}"
        entries = self._system.get_file_info(fs.FileSelector(root, recursive=True))
        paths = (entry.path.removeprefix(f"{root}/") for entry in entries)
        partitions = {
            posixpath.dirname(path) for path in paths if path.endswith(".parquet")
        }
        return {partition: f"{folder}/{partition}" for partition in partitions}

    def _writes(self) -> list[_Commit]:
        entries = self._system.get_file_info(
            fs.FileSelector(self._path, allow_not_found=True)
        )
        markers = filter(
            None,
            (_COMMIT_MARKER_PATTERN.fullmatch(entry.base_name) for entry in entries),
        )
        return sorted(
            _Commit(
                int(marker[1]), marker[2] == "whole", marker[0].removesuffix(".json")
            )
            for marker in markers
        )

    def _current_writes(self) -> list[_Commit]:
        commits = self._writes()
        return commits[
            max((i for i, commit in enumerate(commits) if commit.whole), default=0) :
        ]

    def _description(self, commit: _Commit) -> dict:
        return json.loads(
            files.read_bytes(self._system, f"{self._path}/{commit.folder}.json")
        )

    def _folders(self, *commits: _Commit) -> Iterator[str]:
        for commit in commits:
            yield from self._description(commit).get(
                "partitions", {"": commit.folder}
            ).values()

    def _bytes(self, folders: Iterable[str]) -> int:
        selectors = (fs.FileSelector(f"{self._path}/{folder}") for folder in folders)
        return sum(
            file.size or 0
            for selector in selectors
            for file in self._system.get_file_info(selector)
        )

    def _load(self, *commits: _Commit) -> DataFrame:
        metadata = self._description(commits[-1])
        schema = StructType.fromJson(metadata["schema"])
        folders = [f"{self.location}/{folder}" for folder in self._folders(*commits)]
        if "partitions" not in metadata:
            return self.spark.read.schema(schema).parquet(*folders)
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.location)
        return reader.parquet(*folders).drop(_WRITE_ID_COLUMN)


class Workspace:
    """The directory that stores a job's tables, reports and progress.

    Pass the same ``location`` again to resume a job. By default, the job gets a new directory
    under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        location = location or f"{get_shared_dir(spark)}/job-{uuid.uuid4().hex}"
        self.location = files.qualify_path(spark, str(location)).rstrip("/")

    def path(self, name: str) -> str:
        """Return the full path of ``name`` within the workspace."""
        return f"{self.location}/{name}"

    def table(
        self, name: str, key: Sequence[str] = (), layout: Layout | None = None
    ) -> StoredTable:
        """Return a handle to a workspace table, which may not exist yet."""
        return StoredTable(self.spark, self.path(name), key, layout)

    def publish(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently and return their new snapshots."""
        return dict(zip(tables, run_concurrently(self.spark, *self._writes(tables))))

    def publishing(self, **tables: DataFrame) -> AbstractContextManager:
        """Overwrite tables, such as reports, in the background while a ``with`` block runs."""
        return in_background(self.spark, *self._writes(tables))

    def _writes(self, tables: dict[str, DataFrame]) -> list[Callable[[], DataFrame]]:
        return [partial(self.table(name).replace, df) for name, df in tables.items()]
