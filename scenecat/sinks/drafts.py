"""Partial downloads that can be resumed after a dropped connection or a lost task.

Within a task, a retry keeps writing to the same temporary file. Across task attempts, a *bookmark*
in the workspace records the location, length and SHA-256 of the downloaded bytes, and the source
version. The next attempt copies those bytes into its own temporary file, verifies the checksum and
requests only the remaining range. Attempts therefore never share a file, and the filesystem does
not need to support appends.
"""

import hashlib
import json
from contextlib import suppress
from functools import cached_property
from typing import NamedTuple

from pyarrow import fs

from scenecat import files
from scenecat.sinks.hosts import HostResponse

# Bookmark interval: a lost task loses at most this much progress per file.
BOOKMARK_BYTES = 64 << 20

_COPY_BUFFER_BYTES = 1 << 20


class _ResumeState(NamedTuple):
    offset: int
    version: str
    sha256: str
    # Path of the temporary file, or None if its bytes were saved to the workspace ``.part`` file.
    draft: str | None


class Draft:
    """Resumable writer that downloads a response body to ``path`` through a temporary file.

    The bookmark (``.offset``) and saved partial data (``.part``) paths start with ``state_prefix``.
    """

    def __init__(
        self,
        filesystem: fs.FileSystem,
        path: str,
        state_fs: fs.FileSystem,
        state_prefix: str,
    ):
        self._system, self._path = filesystem, path
        self._stem_system = state_fs
        self._stem = state_prefix
        self._draft = self._stream = self._version = None
        self.size = 0
        self._marked = 0
        self._digest = hashlib.sha256()

    def __enter__(self) -> "Draft":
        return self

    def __exit__(self, *_: object) -> None:
        if self._stream:
            self.close()

    @property
    def sha256(self) -> str:
        """The SHA-256 hex digest of the bytes written so far."""
        return self._digest.hexdigest()

    def resume_point(self) -> tuple[int, str] | None:
        """Return the resume offset and the source version it requires, or None if not resumable."""
        if self._stream:
            return (self.size, self._version) if self._version else None
        return self._bookmark and self._bookmark[:2]

    def receive(self, response: HostResponse) -> None:
        """Write a full body or its remaining range. Raise ``ConnectionError`` if a retry is needed."""
        if response.offset == 0:
            self.start_over()
        elif (
            response.offset,
            response.version,
        ) != self.resume_point() or not self._catch_up():
            self.start_over()
            raise ConnectionError("the rest of the body does not fit its beginning")
        self._version = response.version
        for chunk in filter(None, response.chunks):
            self._append(chunk)
            if self._version and self.size - self._marked >= BOOKMARK_BYTES:
                self._stream.flush()
                self._mark(self._draft)

    def start_over(self) -> None:
        """Discard all received bytes and reset the resume state."""
        if self._stream:
            self._stream.close()
            self._system.delete_file(self._draft)
        self._stream = self._version = self._bookmark = None
        if self.size:
            self.size, self._marked, self._digest = 0, 0, hashlib.sha256()

    def finish(self) -> None:
        """Commit the download by moving the temporary file to its final path."""
        self._stream.close()
        self._system.move(self._draft, self._path)
        self._stream = None

    def close(self) -> None:
        """Save any resumable bytes to the workspace, then delete the archive's temporary file."""
        try:
            if self._stream and self._version:
                self._stream.close()
                with files.whole_file(
                    self._stem_system, f"{self._stem}.part"
                ) as part_file:
                    with self._system.open_input_stream(
                        self._draft, compression=None
                    ) as temp_file:
                        part_file.upload(temp_file)
                self._mark(None)
        finally:
            self.start_over()

    def _append(self, chunk: bytes) -> None:
        if not self._stream:
            self._draft = self._draft or files.draft_path(self._path)
            self._stream = files.create_file(self._system, self._draft)
        self._stream.write(chunk)
        self._digest.update(chunk)
        self.size += len(chunk)

    def _mark(self, temp_path: str | None) -> None:
        with files.whole_file(self._stem_system, f"{self._stem}.offset") as stream:
            stream.write(
                json.dumps([self.size, self._version, self.sha256, temp_path]).encode()
            )
        self._marked = self.size

    @cached_property
    def _bookmark(self) -> _ResumeState | None:
        content = files.read_bytes(self._stem_system, f"{self._stem}.offset")
        return _ResumeState(*json.loads(content)) if content else None

    def _catch_up(self) -> bool:
        """Restore a previous attempt's bytes and return whether their checksum matches.

        Return True without copying if this attempt has already written data.
        """
        if self._stream:
            return True
        offset, _, expected_sha256, temp_path = self._bookmark
        filesystem, path = (
            (self._system, temp_path)
            if temp_path
            else (self._stem_system, f"{self._stem}.part")
        )
        with suppress(FileNotFoundError), filesystem.open_input_stream(
            path, None
        ) as partial_file:
            while chunk := partial_file.read(
                min(_COPY_BUFFER_BYTES, offset - self.size)
            ):
                self._append(chunk)
        return self.sha256 == expected_sha256
