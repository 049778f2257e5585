"""Call the services' JSON APIs from the executors and cache the responses."""

import json
from collections.abc import Iterator
from contextlib import closing
from functools import partial
from http import HTTPStatus
from typing import Any

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, sha2, substring, when

from scenecat import files
from scenecat.missions import CDSE
from scenecat.session import materialize
from scenecat.sinks.hosts import Host, Opener, HostResponse
from scenecat.sinks.store import Workspace
from scenecat.sinks.transfer import transfer
from scenecat.sources.folders import with_file_contents

# The error message fields of the two services, and the Landsat error codes that are retryable.
MESSAGE_FIELDS = ("errorMessage", "detail")
_TRANSIENT_CODES = ("RATE_LIMIT", "SERVER_ERROR")


class ServiceClient:
    """API client that runs each request as a transfer of its response into the workspace.

    Requests therefore run in parallel and are retried. A successful request is never repeated in
    the same workspace, even if a task or the whole job restarts. Only complete responses with
    status 200 are saved, so the response file itself marks success and no receipt is needed.
    """

    def __init__(self, host: Host, workspace: Workspace):
        self.live = host.live
        self._host = _ValidatingHost(host)
        self._workspace = Workspace(workspace.spark, workspace.path("service_calls"))

    def call(self, requests: DataFrame, edition: int = 0) -> DataFrame:
        """Add the response to each distinct ``(source_ref, payload)`` row.

        Adds ``call_id``, ``received_at``, ``http_status`` and ``body``. A failed request has a null
        ``body``, an ``error`` and the service's own ``message``. Responses are cached per
        ``edition``, so pass a new one to repeat earlier requests, as polling requires.
        """
        cache_dir = self._workspace.path(f"answers/{edition}")
        request_hash = sha2(concat_ws("\n", "source_ref", "payload"), 256)
        manifest = requests.withColumns(
            {"outdir": substring(request_hash, 1, 2), "rel_path": request_hash}
        )
        results_df = transfer(
            manifest, self._host, cache_dir, self._workspace, with_receipts=False
        )
        path = concat_ws("/", lit(cache_dir), "outdir", "rel_path")
        responses_df = with_file_contents(
            results_df.withColumn("path", when(col("status") == "saved", path))
        )
        return materialize(
            responses_df.selectExpr(
                *requests.columns,
                "xxhash64(rel_path) AS call_id",
                "coalesce(modified_at, current_timestamp()) AS received_at",
                f"if(status = 'saved', {HTTPStatus.OK.value}, last_status) AS http_status",
                "string(content) AS body",
                "error",
                "message",
            )
        )

    def next_edition(self) -> int:
        """Return an ``edition`` (cache version) not yet used in this workspace."""
        filesystem, cache_root = files.resolve_filesystem(
            self._workspace.path("answers")
        )
        edition_dirs = filesystem.get_file_info(
            fs.FileSelector(cache_root, allow_not_found=True)
        )
        return 1 + max(
            (int(directory.base_name) for directory in edition_dirs), default=0
        )


class _ValidatingHost:
    """Host wrapper that fails malformed or ``errorCode`` responses so they are not cached."""

    def __init__(self, host: Host):
        self._host = host
        self.connections = host.connections

    def prepare(self, manifest: DataFrame) -> DataFrame:
        return self._host.prepare(manifest)

    def opener(self) -> Opener:
        return partial(_iter_validated_responses, self._host.opener(), self._host.live)


def _iter_validated_responses(
    opener: Opener, live: bool, item: dict[str, Any]
) -> Iterator[HostResponse]:
    with closing(opener(item)) as responses:
        for response in responses:
            validated = _validate_response(
                response, has_codes=item.get("service") != CDSE
            )
            yield validated if live else validated._replace(transient=False)


def _validate_response(response: HostResponse, has_codes: bool) -> HostResponse:
    try:
        body = b"".join(response.chunks)
        parsed_body = json.loads(body)
    except (ConnectionError, ValueError):
        parsed_body = None
    is_throttled = response.status == HTTPStatus.TOO_MANY_REQUESTS
    if not isinstance(parsed_body, dict):
        is_malformed = response.status == HTTPStatus.OK
        return HostResponse(
            response.status,
            (),
            "garbled answer" if is_malformed else None,
            is_malformed or is_throttled,
        )
    error_code = parsed_body.get("errorCode") if has_codes else None
    if response.status == HTTPStatus.OK and error_code is None:
        return HostResponse(response.status, [body])
    messages = [
        str(parsed_body[key])
        for key in MESSAGE_FIELDS
        if parsed_body.get(key) is not None
    ]
    error = (
        ": ".join(messages if error_code is None else [str(error_code), *messages])
        or "refused"
    )
    is_transient = is_throttled or error_code in _TRANSIENT_CODES
    return HostResponse(
        response.status, (), error, is_transient, min(messages, default=None)
    )
