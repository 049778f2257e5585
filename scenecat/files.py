"""File utilities that work on both the driver and executors, on any shared file system."""

import os
import posixpath
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager, suppress

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

_SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*:/")


def qualify_path(spark: SparkSession, location: str) -> str:
    """Qualify a path that has no scheme with Spark's default file system."""
    if _SCHEME.match(location):
        return location
    default_fs = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS")
    if default_fs.startswith("file:"):
        return f"file:{os.path.abspath(location)}"
    return posixpath.join(default_fs, location.lstrip("/"))


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the file system and path for a Spark-style location, which is not URL-encoded."""
    if location.startswith("file:") or not _SCHEME.match(location):
        return fs.LocalFileSystem(), os.path.abspath(re.sub(r"^file:/+", "/", location))
    scheme, _, rest = location.partition("://")
    authority, _, path = rest.partition("/")
    system, base_path = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return system, posixpath.join(base_path, path)


def safe_join(root: str, *parts: str) -> str:
    """Join untrusted path parts onto ``root``, raising ``ValueError`` on path traversal."""
    segments = [
        name for part in parts for name in part.split("/") if name not in ("", ".")
    ]
    relative_path = "/".join(segments)
    if ".." in segments or "\0" in relative_path:
        raise ValueError(f"path does not stay beneath its root: {'/'.join(parts)!r}")
    return posixpath.join(root, relative_path) if relative_path else root


def get_file_info(location: str) -> fs.FileInfo:
    """Return the file type, size and modification time for a location."""
    system, path = resolve_filesystem(location)
    return system.get_file_info(path)


def exists(location: str) -> bool:
    """Return whether a file or directory exists at a location."""
    return get_file_info(location).type != fs.FileType.NotFound


def spark_path_exists(spark: SparkSession, location: str) -> bool:
    """Driver-only version of ``exists`` that supports every file system Spark can read."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(
        path
    )


def read_bytes(system: fs.FileSystem, path: str) -> bytes | None:
    """Return the contents of a small file, or None if the file does not exist."""
    if not system.get_file_info(path).is_file:
        return None
    with system.open_input_stream(path, compression=None) as stream:
        return stream.read()


def create_file(system: fs.FileSystem, path: str) -> pa.NativeFile:
    """Open a new file for writing, creating its parent directory only if it is missing."""
    try:
        return system.open_output_stream(path, compression=None)
    except FileNotFoundError:
        system.create_dir(posixpath.dirname(path))
        return system.open_output_stream(path, compression=None)


def draft_path(path: str) -> str:
    """Return a unique, hidden temporary path in the same directory as ``path``."""
    parent, separator, _ = path.rpartition("/")
    return f"{parent}{separator}.{os.urandom(16).hex()}.part"


@contextmanager
def whole_file(system: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Write atomically: yield a stream to a temporary file that is moved to ``path`` on success."""
    temp_path = draft_path(path)
    stream = create_file(system, temp_path)
    try:
        with stream:
            yield stream
        system.move(temp_path, path)
    except BaseException:
        system.delete_file(temp_path)
        raise


@contextmanager
def sharing(*folders: str) -> Iterator[Callable[[], None]]:
    """Yield a check for tasks to call, which raises if the executor does not share ``folders``.

    On a cluster, a plain path may point to each node's local disk, where files would be silently
    lost. A marker file is kept in each writable folder until the context exits.
    """
    markers = {}

    def check_shared() -> None:
        for folder, marker in markers.items():
            if not exists(marker):
                raise RuntimeError(
                    f"{folder} is not shared by all machines of the cluster"
                )

    with ExitStack() as cleanup:
        for folder in folders:
            marker = f"{folder}/.{uuid.uuid4().hex}.shared"
            system, path = resolve_filesystem(marker)
            with suppress(OSError):
                create_file(system, path).close()
                cleanup.callback(system.delete_file, path)
                markers[folder] = marker
        yield check_shared
