"""Serialize and parse WARC records (ISO 28500), with recovery from corrupt records."""

import base64
import hashlib
import io
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator, Mapping
from itertools import chain, islice
from typing import BinaryIO, NamedTuple

_LINE_END = b"\r\n"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_VERSION_BYTES = 10
_RECORD_START_PATTERN = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_HEADER_FIELD_PATTERN = re.compile(r"([\w!#$%&'*+.^`|~-]+):([^\r\n]*)\r\n", re.ASCII)
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_READ_BYTES = 1 << 14

# Gzip members are decompressed in pages of about this size. Two pages are cached at a time.
_PAGE_BYTES = 16 << 20


class Entry(NamedTuple):
    """A byte range of an archive, holding either a valid record or an unreadable gap.

    For a gap, ``damage`` names the check that failed at its start. Header names are lowercase.
    Entries inside a gzip member report the byte range of the whole member.
    """

    offset: int
    length: int
    damage: str | None = None
    headers: dict[str, str] | None = None
    payload: bytes | None = None


class _CorruptRecordError(Exception):
    """Raised when a record fails validation. The message identifies the failed check."""


def format_sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest of ``content`` in the base32 format used by WARC headers."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def gzip_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as a standalone gzip member, omitting headers whose value is None."""
    fields = {
        **headers,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header_bytes = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        header_bytes + _BLANK_LINE + block + _BLANK_LINE, level, _GZIP_WBITS
    )


def recover_records(
    stream: BinaryIO, size: int, max_bytes: int, unzip: bool = True
) -> Iterator[Entry]:
    """Yield the valid records and the gaps between them, covering all ``size`` bytes.

    After a validation failure, reading resumes at the next valid gzip member or record.
    """
    offset, gap = 0, None
    while offset < size:
        stream.seek(offset)
        is_gzip = unzip and stream.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
        stream.seek(offset)
        try:
            entries = (
                _read_member(stream, max_bytes)
                if is_gzip
                else [_read_record(stream, size, max_bytes)]
            )
        except _CorruptRecordError as error:
            gap = gap or Entry(offset, 0, str(error))
            offset = _find_next_record_start(stream, offset + 1, size)
            continue
        end = stream.tell()
        if gap:
            yield gap._replace(length=offset - gap.offset)
        yield from entries
        offset, gap = end, None
    if gap:
        yield gap._replace(length=size - gap.offset)


def _find_next_record_start(stream: BinaryIO, offset: int, size: int) -> int:
    for start in range(offset, size, _READ_BYTES):
        stream.seek(start)
        if match := _RECORD_START_PATTERN.search(
            stream.read(_READ_BYTES + _VERSION_BYTES)
        ):
            return start + match.start()
    return size


class _PagedMember(io.RawIOBase):
    """A seekable view of a validated gzip member that decompresses pages on demand.

    ``checkpoints`` holds each page's uncompressed offset, its offset in ``stream``, and the
    decompressor state at that point.
    """

    def __init__(self, stream: BinaryIO, checkpoints: list[tuple]):
        self._stream, self._marks = stream, checkpoints
        self._position, self._pages = 0, {}

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = offset + {io.SEEK_SET: 0, io.SEEK_CUR: self._position}[whence]
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        page_index = (
            bisect_right(
                self._marks, self._position, key=lambda checkpoint: checkpoint[0]
            )
            - 1
        )
        page_start, stream_offset, decompressor = self._marks[page_index]
        page = self._pages.pop(page_index, None)
        if page is None:
            self._stream.seek(stream_offset)
            page = _inflate_page(self._stream, decompressor.copy())
        self._pages = dict([*self._pages.items(), (page_index, page)][-2:])
        chunk = memoryview(page)[self._position - page_start :][: len(buffer)]
        buffer[: len(chunk)] = chunk
        self._position += len(chunk)
        return len(chunk)


def _inflate_page(stream: BinaryIO, decompressor: "zlib._Decompress") -> bytes:
    page = io.BytesIO()
    while not decompressor.eof and page.tell() < _PAGE_BYTES:
        chunk = stream.read(_READ_BYTES)
        _require(chunk, "cut_off")
        try:
            page.write(decompressor.decompress(chunk))
        except zlib.error as error:
            raise _CorruptRecordError("bad_gzip") from error
    return page.getvalue()


def _read_member(stream: BinaryIO, max_bytes: int) -> Iterator[Entry]:
    """Validate an entire gzip member of any size, then parse its records lazily."""
    offset = stream.tell()
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    checkpoints = []
    size = 0
    while not decompressor.eof:
        checkpoints.append((size, stream.tell(), decompressor.copy()))
        page = _inflate_page(stream, decompressor)
        size += len(page)
    end = stream.tell() - len(decompressor.unused_data)
    content = (
        io.BufferedReader(_PagedMember(stream, checkpoints))
        if checkpoints[1:]
        else io.BytesIO(page)
    )
    entries = recover_records(content, size, max_bytes, unzip=False)
    # Gaps are never consecutive, so the first valid record, if any, is among the first two entries.
    first_entries = list(islice(entries, 2))
    _require(first_entries, "no_version_line")
    _require(any(entry.headers for entry in first_entries), first_entries[0].damage)
    stream.seek(end)
    return (
        entry._replace(offset=offset, length=end - offset)
        for entry in chain(first_entries, entries)
    )


def _read_record(stream: BinaryIO, size: int, max_bytes: int) -> Entry:
    offset = stream.tell()
    _require(_VERSION_LINE.fullmatch(stream.read(_VERSION_BYTES)), "no_version_line")
    headers = _read_headers(stream, max_bytes)
    length = int(headers["content-length"])
    _require(stream.tell() + length + len(_BLANK_LINE) <= size, "cut_off")
    _require(length <= max_bytes, "oversized")
    block = stream.read(length)
    _require(stream.read(len(_BLANK_LINE)) == _BLANK_LINE, "bad_length")
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    _require(_is_digest_valid(headers.get("warc-block-digest"), block), "bad_digest")
    # Revisits and truncated records lack the full payload, so its digest cannot be verified.
    if headers["warc-type"] != "revisit" and "warc-truncated" not in headers:
        _require(
            _is_digest_valid(headers.get("warc-payload-digest"), payload), "bad_digest"
        )
    return Entry(offset, stream.tell() - offset, None, headers, payload)


def _read_headers(stream: BinaryIO, max_bytes: int) -> dict[str, str]:
    headers, name, size = {}, None, 0
    while (line := stream.readline(max_bytes)) != _LINE_END:
        size += len(line)
        _require(size <= max_bytes, "oversized")
        text = line.decode(errors="replace")
        if name and text.startswith((" ", "\t")):
            headers[name] += " " + text.strip()
        else:
            match = _HEADER_FIELD_PATTERN.fullmatch(text)
            _require(match, "bad_header")
            name = match[1].lower()
            headers[name] = match[2].strip()
    _require(_REQUIRED_FIELDS <= headers.keys(), "bad_header")
    _require(re.fullmatch("[0-9]{1,18}", headers["content-length"]), "bad_header")
    return headers


def _is_digest_valid(label: str | None, content: bytes) -> bool:
    """Verify a base32 or hex digest. Missing digests and unknown algorithms are accepted."""
    algorithm, _, expected = (label or "").lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, content).digest()
    encoded_digests = digest.hex(), base64.b32encode(digest).decode().lower().rstrip(
        "="
    )
    return expected.rstrip("=") in encoded_digests


def _require(condition: object, damage: str) -> None:
    if not condition:
        raise _CorruptRecordError(damage)
