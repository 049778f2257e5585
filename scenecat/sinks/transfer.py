"""Download the sources in a manifest in parallel, tolerating interruptions and task retries.

Each payload is streamed to a temporary draft file and renamed once complete. Just before the
rename, a small receipt records the attempt count, size and checksum. A retried task or a new run
finds the file and its receipt and reports the same outcome without contacting the host again.
Interrupted downloads resume from their last offset; see ``drafts``. Receipts for small files are
appended to logs; see ``receipt_logs``.
"""

import hashlib
import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing
from functools import partial
from http import HTTPStatus
from itertools import islice
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    concat_ws,
    lit,
    sha2,
    split,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from scenecat import files
from scenecat.session import materialize, repartition_across_cores
from scenecat.sinks.drafts import Draft
from scenecat.sinks.hosts import MAX_ATTEMPTS, Host, Opener, HostResponse
from scenecat.sinks.receipt_logs import (
    MAX_LOGGED_BYTES,
    ReceiptLog,
    resume_receipt_logs,
)
from scenecat.sinks.store import Workspace

_OUTCOME_SCHEMA = pa.schema(
    {
        "status": pa.string(),
        "tries": pa.int32(),
        "last_status": pa.int32(),
        "size_bytes": pa.int64(),
        "sha256": pa.string(),
        "error": pa.string(),
        "resumed": pa.bool_(),
        "message": pa.string(),
    }
)


class TransferOutcome(NamedTuple):
    """The result of one transfer. ``resumed`` is true if the file already existed."""

    status: str
    tries: int = 0
    last_status: int | None = None
    size_bytes: int | None = None
    sha256: str | None = None
    error: str | None = None
    resumed: bool = False
    message: str | None = None


_NO_RESPONSE_OUTCOME = TransferOutcome("failed", error="no reply")


def transfer(
    manifest: DataFrame,
    host: Host,
    root: str,
    workspace: Workspace,
    replace_once_per: Sequence[str] = (),
    with_receipts: bool = True,
) -> DataFrame:
    """Download each ``source_ref`` to ``root/outdir/rel_path`` and add ``TransferOutcome`` columns.

    Destinations must be unique within the manifest. Existing non-empty files are skipped, unless
    ``replace_once_per`` lists columns: a file is then overwritten once for each of their values.

    Receipts are optional unless files are being overwritten. Disabling them saves one write per
    file, but a later attempt must then read each saved file and cannot report its attempt count or
    HTTP status.

    A failure is recorded, leaves any existing file in place and does not affect other transfers.
    The result is read from the workspace's ``transfers`` table, so using it repeats no downloads.
    """
    manifest = materialize(manifest)
    root, receipts_dir = files.qualify_path(
        manifest.sparkSession, str(root)
    ), workspace.path("receipts")
    items = manifest
    log_dir = None
    path = _destination_path(root)
    if with_receipts and not replace_once_per:
        items, log_dir = resume_receipt_logs(
            manifest, f"{receipts_dir}/logs", sha2(path, 256)
        )
    items = repartition_across_cores(
        host.prepare(items), xxhash64(path), tasks=host.connections
    )
    schema = StructType([*manifest.schema, *from_arrow_schema(_OUTCOME_SCHEMA)])
    safe_outdirs = manifest.select("outdir").where(~col("outdir").rlike(r"\.\.|\x00"))
    sample_outdirs = [files.safe_join(root, row.outdir) for row in safe_outdirs.take(1)]
    with files.sharing(receipts_dir, *sample_outdirs) as check_shared:
        transfer_partition = partial(
            _transfer_batches,
            columns=manifest.columns,
            opener=host.opener(),
            open_archive=partial(
                _Archive, root, receipts_dir, replace_once_per, with_receipts, log_dir
            ),
            check_shared=check_shared,
        )
        return workspace.table("transfers").replace(
            items.mapInArrow(transfer_partition, schema)
        )


def _destination_path(root: str) -> Column:
    """Return each row's destination path, normalized in the same way as ``files.safe_join``."""
    segments = split(concat_ws("/", "outdir", "rel_path"), "/")
    base_path = files.resolve_filesystem(root)[1].removesuffix("/")
    return concat_ws("/", lit(base_path), array_remove(array_remove(segments, ""), "."))


def _transfer_batches(
    batches: Iterable[pa.RecordBatch],
    columns: list[str],
    opener: Opener,
    open_archive: Callable[[], "_Archive"],
    check_shared: Callable[[], None],
) -> Iterator[pa.RecordBatch]:
    check_shared()
    archive = open_archive()
    for batch in batches:
        outcomes = [archive.fetch(item, opener) for item in batch.to_pylist()]
        outcome_batch = pa.RecordBatch.from_struct_array(
            pa.array(outcomes, pa.struct(_OUTCOME_SCHEMA))
        )
        yield pa.RecordBatch.from_arrays(
            [*batch.select(columns).columns, *outcome_batch.columns],
            [*columns, *outcome_batch.schema.names],
        )


class _Archive:
    """Reads and writes destination files and their receipts for a single task."""

    def __init__(
        self,
        root: str,
        receipts_dir: str,
        replace_once_per: Sequence[str],
        with_receipts: bool = True,
        log_dir: str | None = None,
    ):
        self._system, self._root = files.resolve_filesystem(root)
        self._receipt_system, self._receipts = files.resolve_filesystem(receipts_dir)
        self._replacing = replace_once_per
        self._with_receipts = with_receipts
        self._log = ReceiptLog(log_dir) if log_dir else None

    def fetch(self, item: dict[str, Any], opener: Opener) -> TransferOutcome:
        try:
            path = files.safe_join(self._root, item["outdir"], item["rel_path"])
            receipt_name = _receipt_name(
                path, *(str(item[name]) for name in self._replacing)
            )
            if previous_outcome := self._earlier_outcome(
                path, receipt_name, item.get("logged_receipt")
            ):
                return previous_outcome._replace(resumed=True)
            draft = Draft(
                self._system,
                path,
                self._receipt_system,
                self._receipt_path(receipt_name),
            )
            responses = opener(item | {"resume_point": draft.resume_point})
            with draft, closing(responses):
                return self._download(draft, receipt_name, responses)
        except (OSError, ValueError) as error:
            return TransferOutcome("failed", error=str(error))

    def _download(
        self, draft: Draft, receipt_name: str, responses: Iterator[HostResponse]
    ) -> TransferOutcome:
        outcome = _NO_RESPONSE_OUTCOME
        for attempt, response in enumerate(islice(responses, MAX_ATTEMPTS), start=1):
            if (
                response.status == HTTPStatus.OK or response.offset
            ) and not response.fault:
                try:
                    draft.receive(response)
                    return self._save(draft, receipt_name, response.status, attempt)
                except ConnectionError:
                    response = HostResponse(None)
            elif response.status == HTTPStatus.REQUESTED_RANGE_NOT_SATISFIABLE:
                response = response._replace(transient=bool(draft.resume_point()))
                draft.start_over()
            outcome = TransferOutcome(
                "failed",
                attempt,
                response.status,
                error=response.error,
                message=response.message,
            )
            if not response.retryable:
                break
        return outcome

    def _save(
        self, draft: Draft, receipt_name: str, status: int, attempts: int
    ) -> TransferOutcome:
        if not draft.size:
            return TransferOutcome("failed", attempts, status, error="empty body")
        outcome = TransferOutcome("saved", attempts, status, draft.size, draft.sha256)
        if self._with_receipts and not self._replacing:
            self._write_receipt(receipt_name, outcome)
        draft.finish()
        # When overwriting, rename first; otherwise a crash could mark the old file as up to date.
        if self._replacing:
            self._write_receipt(receipt_name, outcome)
        return outcome

    def _earlier_outcome(
        self, path: str, receipt_name: str, logged_receipt: bytes | None
    ) -> TransferOutcome | None:
        """Return the outcome if no download is needed. Hash the file only if no receipt matches."""
        file_info = self._system.get_file_info(path)
        if not file_info.is_file or file_info.size == 0:
            return None
        content = (
            (self._log.find(receipt_name) or logged_receipt)
            if self._is_logged(file_info.size)
            else None
        )
        if not content:
            content = files.read_bytes(
                self._receipt_system, self._receipt_path(receipt_name, ".json")
            )
        recorded_outcome = (
            TransferOutcome(**json.loads(content))
            if content and content.endswith(b"}")
            else None
        )
        if self._replacing or (
            recorded_outcome and recorded_outcome.size_bytes == file_info.size
        ):
            return recorded_outcome
        with self._system.open_input_stream(path, compression=None) as stream:
            digest = hashlib.file_digest(stream, "sha256")
        return TransferOutcome(
            "saved", size_bytes=file_info.size, sha256=digest.hexdigest()
        )

    def _write_receipt(self, receipt_name: str, outcome: TransferOutcome) -> None:
        """Write a receipt without a rename. A partial one has no closing brace and is ignored."""
        content = (
            f'{{"status": "saved", "tries": {outcome.tries}, "last_status": {outcome.last_status},'
            f' "size_bytes": {outcome.size_bytes}, "sha256": "{outcome.sha256}"}}'
        ).encode()
        if self._is_logged(outcome.size_bytes):
            self._log.add(receipt_name, content)
        else:
            with files.create_file(
                self._receipt_system, self._receipt_path(receipt_name, ".json")
            ) as stream:
                stream.write(content)

    def _is_logged(self, size_bytes: int) -> bool:
        return self._log is not None and size_bytes <= MAX_LOGGED_BYTES

    def _receipt_path(self, receipt_name: str, suffix: str = "") -> str:
        return f"{self._receipts}/{receipt_name[:2]}/{receipt_name}{suffix}"


def _receipt_name(*key_parts: str) -> str:
    return hashlib.sha256("\0".join(key_parts).encode()).hexdigest()
