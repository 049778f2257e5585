"""Append-only receipt logs for small files, where a receipt file costs as much as the payload.

Each task attempt of a transfer writes one log, with one receipt name and its content per line. A
retried task reads the logs of its own partition. Entries from previous transfers are joined to the
manifest, so no task has to read all the logs.
"""

import os
import uuid

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from scenecat import files
from scenecat.operators.skew import lookup

# For larger payloads, the overhead of a separate receipt file is negligible.
MAX_LOGGED_BYTES = 1 << 20

_APPEND_FLAGS = os.O_WRONLY | os.O_APPEND | os.O_CREAT


def resume_receipt_logs(
    manifest: DataFrame, logs_dir: str, receipt_name: Column
) -> tuple[DataFrame, str | None]:
    """Return the manifest with each row's latest ``logged_receipt``, and a directory for new logs.

    The column is added only if previous logs exist. The directory is None unless the filesystem is
    local or mounted, because other filesystems may not support appends.
    """
    filesystem, path = files.resolve_filesystem(logs_dir)
    if not isinstance(filesystem, fs.LocalFileSystem):
        return manifest, None
    previous_runs = filesystem.get_file_info(
        fs.FileSelector(path, allow_not_found=True)
    )
    if previous_runs:
        lines = manifest.sparkSession.read.text(logs_dir, recursiveFileLookup=True)
        complete_entries = lines.where(col("value").endswith("}")).selectExpr(
            "split_part(value, '\t', 1) AS _name",
            "split_part(value, '\t', 2) AS content",
            "_metadata.file_path AS log",
        )
        # Transfers and attempts are numbered, so paths sort in write order.
        latest_receipts = complete_entries.groupBy("_name").agg(
            expr("binary(max_by(content, log)) logged_receipt")
        )
        keyed_manifest = manifest.withColumn("_name", receipt_name)
        manifest = lookup(keyed_manifest, latest_receipts, ["_name"], "left").drop(
            "_name"
        )
    return manifest, f"{logs_dir}/{len(previous_runs):08d}-{uuid.uuid4().hex[:12]}"


class ReceiptLog:
    """The current task attempt's receipt log, stored under a transfer's ``log_dir``."""

    def __init__(self, log_dir: str):
        task_context = TaskContext.get()
        self._system, self._folder = files.resolve_filesystem(
            f"{log_dir}/{task_context.partitionId()}"
        )
        self._path = f"{self._folder}/{task_context.taskAttemptId():020d}.log"
        self._receipts, self._offsets = {}, {}

    def add(self, name: str, content: bytes) -> None:
        """Append a receipt and close the log, making it visible to other nodes on a shared mount.

        The newline is written first so that a partial write cannot corrupt the next entry. Logs are
        on a mounted filesystem, where opening an Arrow stream would cost more than the write.
        """
        try:
            fd = os.open(self._path, _APPEND_FLAGS, 0o666)
        except FileNotFoundError:
            self._system.create_dir(self._folder)
            fd = os.open(self._path, _APPEND_FLAGS, 0o666)
        try:
            line = f"\n{name}\t".encode() + content
            while line:
                line = line[os.write(fd, line) :]
        finally:
            os.close(fd)

    def find(self, name: str) -> bytes | None:
        """Return the latest receipt logged under ``name`` by any attempt for this partition."""
        log_files = self._system.get_file_info(
            fs.FileSelector(self._folder, allow_not_found=True)
        )
        for path in sorted(
            log.path for log in log_files if log.size > self._offsets.get(log.path, 0)
        ):
            self._read_on(path)
        return self._receipts.get(name.encode())

    def _read_on(self, path: str) -> None:
        """Load the complete lines appended to a log since it was last read."""
        offset = self._offsets.get(path, 0)
        with self._system.open_input_file(path) as log_file:
            new_bytes = log_file.read_at(log_file.size() - offset, offset)
        self._offsets[path] = offset + new_bytes.rfind(b"}") + 1
        complete_lines = (
            line for line in new_bytes.splitlines() if line.endswith(b"}")
        )
        self._receipts.update(line.split(b"\t") for line in complete_lines)
