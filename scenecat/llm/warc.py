"""Write pages to WARC archives, deduplicating payloads as revisits, and recover their records."""

import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, sha2, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from scenecat import files
from scenecat.llm.warc_records import gzip_record, recover_records, format_sha1_digest
from scenecat.llm.words import blocks
from scenecat.operators.skew import broadcast_if_small, lookup
from scenecat.session import materialize, repartition_across_cores
from scenecat.sinks.store import StoredTable

# Records that declare a larger size are quarantined instead of being loaded into memory.
MAX_RECORD_BYTES = 1 << 30

# Upper bound on the size of a record written from a single Spark row.
_MAX_WRITTEN_BYTES = 1 << 33

_BUFFER_BYTES = 4 << 20
_ROWS_PER_BATCH = 2048
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="

_GAP_COLUMNS = ("path", "offset", "length", "damage")
_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "damage": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    gzip_level: int = 3,
) -> DataFrame:
    """Write one WARC record per page and return each file's ``path`` and ``records`` count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ``page_id`` is written as a response and the others as revisits of it. The ID is stored in the
    ``Page-ID`` header. Each partition writes one file atomically, and a retried task overwrites it.

    Only ``page_id``, ``url`` and ``html`` are used. A null ``html`` is treated as empty, a null
    ``url`` becomes ``about:blank``, and a null ID sorts lowest. Duplicate rows produce duplicate
    records, and empty input produces no files.
    """
    payloads = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "make_valid_utf8(string(url)) AS url",
        "binary(coalesce(html, '')) AS payload",
    ).withColumn("content", unhex(sha2("payload", 256)))
    duplicates = (
        payloads.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original_id"), count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    records = lookup(
        payloads, broadcast_if_small(materialize(duplicates)), ["content"], "left"
    )
    write_partition = partial(
        _write_partition,
        prefix=f"{files.qualify_path(pages.sparkSession, str(output_dir))}/{uuid.uuid4().hex[:12]}",
        date=f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        gzip_level=gzip_level,
    )
    return materialize(
        records.mapInArrow(write_partition, "path string, records bigint")
    )


def read_archives(
    archives: DataFrame, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read the files in ``archives.path``, returning one row per record or quarantined byte range.

    Records have ``headers`` (with lowercase names) and ``payload``. Quarantined ranges have
    ``damage`` instead, which names the first failed check. ``offset`` and ``length`` cover every
    byte of a file. Files may be uncompressed, gzipped per record, gzipped as a whole, or a mix.
    Each file is streamed by a single task.

    Null paths are ignored and duplicate paths are read once. An empty file produces no rows, and
    a missing file raises an error.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for location in batch["path"].to_pylist():
                yield from _read_file(location, max_record_bytes)

    paths = repartition_across_cores(
        archives.select("path").dropna(), "path"
    ).distinct()
    return paths.mapInArrow(read_partition, from_arrow_schema(_ENTRY_SCHEMA))


def get_quarantined_ranges(entries: DataFrame) -> DataFrame:
    """Return the byte ranges that ``read_archives`` could not recover."""
    return entries.where("damage IS NOT NULL").select(*_GAP_COLUMNS)


def archive_and_index(
    pages: DataFrame, output_dir: str, quarantine_table: StoredTable
) -> DataFrame:
    """Archive pages of any size, read them back, and return the index described in ``index_pages``.

    Quarantined ranges are written to ``quarantine_table``. Raises ``OSError`` if a record cannot
    be read back.
    """
    archives = write_archives(pages, output_dir)
    entries = _materialize_summaries(read_archives(archives, _MAX_WRITTEN_BYTES))
    quarantine_table.overwrite(get_quarantined_ranges(entries))
    written_count = archives.agg(F.sum("records")).first()[0] or 0
    if (
        missing_count := written_count
        - entries.where("record_type IN ('response', 'revisit')").count()
    ):
        raise OSError(
            f"{missing_count} records could not be read back; see {quarantine_table.location}"
        )
    return _build_index(entries)


def index_pages(entries: DataFrame) -> DataFrame:
    """Build an index with one row per response or revisit record.

    Each revisit gets the payload size and ``page_id`` of the response it refers to. Both are null
    if that response is missing.
    """
    return _build_index(_materialize_summaries(entries))


def _materialize_summaries(entries: DataFrame) -> DataFrame:
    """Materialize entry metadata without payloads, so that the archives are read only once."""
    return materialize(
        entries.selectExpr(
            *_GAP_COLUMNS,
            "try_cast(headers['page-id'] AS bigint) AS page_id",
            "bigint(length(payload)) AS payload_bytes",
            "substring_index(headers['warc-payload-digest'], ':', -1) AS payload_digest",
            "headers['warc-type'] AS record_type",
            "coalesce(headers['warc-refers-to'], headers['warc-record-id']) AS response",
        )
    )


def _build_index(summaries: DataFrame) -> DataFrame:
    records = summaries.drop(*_GAP_COLUMNS)
    responses = records.where("record_type = 'response'")
    originals = responses.selectExpr(
        "response", "payload_bytes", "page_id AS refers_to"
    )
    revisits = records.where("record_type = 'revisit'").drop("payload_bytes")
    resolved = lookup(
        revisits, originals.dropDuplicates(["response"]), ["response"], "left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True).drop("response")


def _write_partition(
    batches: Iterator[pa.RecordBatch], prefix: str, date: str, gzip_level: int
) -> Iterator[pa.RecordBatch]:
    chunks = (batch[block] for batch in batches for block in blocks(batch["payload"]))
    pages = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
    first_page = next(pages, None)
    if first_page is None:
        return
    location = f"{prefix}-{TaskContext.get().partitionId():06d}.warc.gz"
    record_count = 0
    with files.whole_file(*files.resolve_filesystem(location)) as archive:
        for page in chain([first_page], pages):
            archive.write(gzip_record(*_record(date=date, **page), gzip_level))
            record_count += 1
    yield pa.record_batch({"path": [location], "records": [record_count]})


def _record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    content: bytes,
    original_id: int | None,
    date: str,
) -> tuple[dict[str, object], bytes]:
    """Build the WARC headers and content block for a page.

    Record IDs are deterministic, so a task can refer to records written by other tasks.
    """

    def make_record_id(target_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{target_page_id}/{content.hex()}').urn}>"

    is_revisit = original_id not in (None, page_id)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", _URI_PUNCTUATION),
        "WARC-Payload-Digest": format_sha1_digest(payload),
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(original_id) if is_revisit else None,
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    return headers, _HTTP_HEAD % len(payload) + (b"" if is_revisit else payload)


def _read_file(location: str, max_record_bytes: int) -> Iterator[pa.RecordBatch]:
    filesystem, path = files.resolve_filesystem(location)
    rows, buffered_bytes = [], 0
    with io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES) as stream:
        for entry in recover_records(stream, stream.raw.size(), max_record_bytes):
            rows.append({"path": location, **entry._asdict()})
            buffered_bytes += len(entry.payload or b"")
            if buffered_bytes >= _BUFFER_BYTES or len(rows) >= _ROWS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)
