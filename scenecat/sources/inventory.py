"""Build an inventory of archive folder trees on the executors, without opening any files.

Spark's built-in file sources are not suitable: they collect the entire listing on the driver, and
they skip empty files and names that start with a dot or an underscore.
"""

import os
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import batched
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from scenecat import files
from scenecat.session import materialize, repartition_across_cores

_ENTRY_SCHEMA = pa.schema(
    {
        "outdir": pa.string(),
        "rel_path": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
        "is_folder": pa.bool_(),
    }
)
_ENTRIES_PER_BATCH = 10_000

_Entry = dict[str, Any]
_Visitor = Callable[[fs.FileSystem, str, _Entry], Iterator[_Entry]]


def scan_archives(outdirs: DataFrame, root: str) -> DataFrame:
    """Return ``archive_inventory`` rows for each ``outdir`` under ``root``; none if it is missing.

    The trees are traversed breadth-first, and each level's folders are repartitioned across all
    tasks so that the whole cluster can list a single large archive. Where file sizes require a
    stat call per file, as on POSIX, those calls are distributed too.
    """
    root = files.qualify_path(outdirs.sparkSession, str(root))

    def visit_all(entries: DataFrame, visit: _Visitor) -> DataFrame:
        visit_partition = partial(_visit_batches, root=root, visit=visit)
        repartitioned = repartition_across_cores(
            entries, xxhash64("outdir", "rel_path")
        )
        return repartitioned.mapInArrow(
            visit_partition, from_arrow_schema(_ENTRY_SCHEMA)
        )

    folders = (
        outdirs.where("outdir IS NOT NULL")
        .selectExpr("outdir", "'' AS rel_path")
        .distinct()
    )
    levels = []
    while not levels or not folders.isEmpty():
        levels.append(materialize(visit_all(folders, _list_folder)))
        folders = levels[-1].where("is_folder")
    file_entries = reduce(DataFrame.union, levels).where("NOT is_folder")
    return visit_all(file_entries, _stat_file).drop("is_folder")


def scan_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``archive_inventory`` rows for a single folder tree, with an empty ``outdir``."""
    return scan_archives(spark.sql("SELECT '' AS outdir"), folder)


def _visit_batches(
    batches: Iterable[pa.RecordBatch], root: str, visit: _Visitor
) -> Iterator[pa.RecordBatch]:
    system, base_path = files.resolve_filesystem(root)

    def iter_results() -> Iterator[_Entry]:
        for batch in batches:
            for entry in batch.to_pylist():
                try:
                    path = files.safe_join(
                        base_path, entry["outdir"], entry["rel_path"]
                    )
                except ValueError:
                    continue
                yield from visit(system, path, entry)

    for entries in batched(iter_results(), _ENTRIES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)


def _list_folder(system: fs.FileSystem, path: str, folder: _Entry) -> Iterator[_Entry]:
    def make_entry(name: str, is_folder: bool) -> _Entry:
        rel_path = f"{folder['rel_path']}/{name}" if folder["rel_path"] else name
        return {
            "outdir": folder["outdir"],
            "rel_path": rel_path,
            "is_folder": is_folder,
        }

    if system.get_file_info(path).type != fs.FileType.Directory:
        return
    if isinstance(system, fs.LocalFileSystem):
        with os.scandir(path) as entries:
            yield from (
                make_entry(e.name, e.is_dir(follow_symlinks=False)) for e in entries
            )
    else:
        for info in system.get_file_info(fs.FileSelector(path)):
            yield make_entry(info.base_name, not info.is_file) | _file_metadata(info)


def _stat_file(system: fs.FileSystem, path: str, entry: _Entry) -> Iterator[_Entry]:
    if entry["size_bytes"] is not None:
        yield entry
    elif (info := system.get_file_info(path)).is_file:
        yield entry | _file_metadata(info)


def _file_metadata(info: fs.FileInfo) -> _Entry:
    return {"size_bytes": info.size, "modified_at": info.mtime}
