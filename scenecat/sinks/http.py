"""An HTTP ``Host`` for the live services, with authentication, retry backoff and streaming."""

import json
import math
import os
import re
import time
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass, field
from http import HTTPStatus
from http.client import HTTPException, HTTPResponse
from itertools import count
from typing import Any, ClassVar
from urllib.error import HTTPError
from urllib.parse import quote, urlencode
from urllib.request import Request, urlopen

from pyspark.sql import DataFrame

from scenecat.missions import CDSE
from scenecat.sinks.hosts import RETRY_STATUSES, Opener, HostResponse, SignInRefused

# Public endpoints of the CDSE and USGS M2M services.
CDSE_SEARCH_URL = "https://catalogue.dataspace.copernicus.eu/odata/v1/Products"
CDSE_PRODUCT_URL = (
    "https://download.dataspace.copernicus.eu/odata/v1/Products({})/$value"
)
CDSE_TOKEN_URL = "https://identity.dataspace.copernicus.eu/auth/realms/CDSE/protocol/openid-connect/token"
M2M_API_URL = "https://m2m.cr.usgs.gov/api/api/json/stable/"
M2M_SEARCH_URL = f"{M2M_API_URL}scene-search"

# Tokens are valid for at least ten minutes; refresh them one minute early.
TOKEN_SECONDS = 540
_CHUNK_BYTES = 1 << 20
_CONTENT_RANGE = re.compile(r"bytes (\d+)-\d+/(\d+)")
_JSON_HEADERS = {"Content-Type": "application/json"}

# Response fields in which the two services report why authentication failed.
_AUTH_ERROR_FIELDS = ("error_description", "errorMessage")


@dataclass(frozen=True)
class Accounts:
    """Credentials for the two services, required only for the services in use."""

    cdse_username: str | None = None
    cdse_password: str | None = field(default=None, repr=False)
    ers_username: str | None = None
    ers_token: str | None = field(default=None, repr=False)

    @classmethod
    def from_environment(cls) -> "Accounts":
        """Read each field from the environment variable of the same name in upper case."""
        return cls(
            **{name: os.environ.get(name.upper()) for name in cls.__dataclass_fields__}
        )


@dataclass
class HttpHost:
    """Fetches a ``source_ref`` that is an HTTP URL, or a product ID if ``service`` is cdse.

    Rows with a ``payload`` are sent as POST requests. Credentials are sent only to the services'
    own endpoints, never to other URLs in the data or on redirects. Each task authenticates lazily.

    An interrupted download is resumed with a range request, which the server honours only if the
    source is unchanged.
    """

    live: ClassVar[bool] = True

    accounts: Accounts = Accounts()
    connections: int | None = 4
    timeout_seconds: float = 60
    backoff_seconds: float = 1
    send: Callable[..., HTTPResponse] = urlopen
    _tokens: dict[str, tuple] = field(default_factory=dict, init=False, repr=False)

    def sign_in(self, service: str, to_download: bool = False) -> None:
        """Validate the credentials. The Sentinel catalog can be searched anonymously.

        Connection errors are ignored here; the tasks retry and handle failures individually.
        """
        with suppress(OSError, HTTPException):
            if service != CDSE:
                self._m2m_token()
            elif to_download or self.accounts.cdse_username:
                self._cdse_token()
        # Token expiry uses this machine's monotonic clock, so tasks must fetch their own tokens.
        self._tokens.clear()

    def prepare(self, manifest: DataFrame) -> DataFrame:
        """Return the manifest unchanged; no extra columns are needed."""
        return manifest

    def opener(self) -> Opener:
        """Return an opener that sends one request per attempt, with exponential backoff."""
        return self._replies

    def _replies(self, item: dict[str, Any]) -> Iterator[HostResponse]:
        if item["source_ref"] is None:
            return
        for attempt in count():
            offset, version = item.get("resume_point", tuple)() or (0, None)
            try:
                request = self._request(item)
                if offset:
                    request.headers |= {
                        "Range": f"bytes={offset}-",
                        "If-range": version,
                    }
                response = self.send(request, timeout=self.timeout_seconds)
            except HTTPError as http_error:
                with http_error:
                    yield HostResponse(http_error.code, _iter_chunks(http_error))
            except (OSError, HTTPException):
                yield HostResponse(None)
            else:
                with response:
                    yield _to_host_response(response, version)
            time.sleep(self.backoff_seconds * 2**attempt)

    def _request(self, item: dict[str, Any]) -> Request:
        source = item["source_ref"]
        payload = item.get("payload")
        if source.startswith(("https://", "http://")):
            request = (
                Request(source, payload.encode(), _JSON_HEADERS)
                if payload
                else Request(source)
            )
            if source.startswith(M2M_API_URL):
                request.add_unredirected_header("X-Auth-Token", self._m2m_token())
        elif item.get("service") == CDSE:
            request = Request(CDSE_PRODUCT_URL.format(quote(source, safe="")))
            request.add_unredirected_header(
                "Authorization", f"Bearer {self._cdse_token()}"
            )
        else:
            raise ValueError(f"not an HTTP address: {source!r}")
        return request

    def _cdse_token(self) -> str:
        form = {
            "client_id": "cdse-public",
            "grant_type": "password",
            "username": self.accounts.cdse_username,
            "password": self.accounts.cdse_password,
        }
        return self._token(
            Request(CDSE_TOKEN_URL, urlencode(form).encode()), "access_token"
        )

    def _m2m_token(self) -> str:
        payload = json.dumps(
            {"username": self.accounts.ers_username, "token": self.accounts.ers_token}
        )
        return self._token(
            Request(f"{M2M_API_URL}login-token", payload.encode(), _JSON_HEADERS),
            "data",
        )

    def _token(self, request: Request, key: str) -> str:
        """A refusal is remembered like a token, so a wrong password is not tried per file."""
        body, expiry = self._tokens.get(request.full_url, ({}, -math.inf))
        if time.monotonic() >= expiry:
            try:
                with self.send(request, timeout=self.timeout_seconds) as response:
                    body = _parse_json_object(response)
            except HTTPError as http_error:
                if http_error.code in RETRY_STATUSES:
                    raise
                body = _parse_json_object(http_error)
            self._tokens[request.full_url] = body, time.monotonic() + TOKEN_SECONDS
        if not body.get(key):
            reasons = (str(body[name]) for name in _AUTH_ERROR_FIELDS if body.get(name))
            raise SignInRefused(
                ": ".join([f"sign-in refused by {request.host}", *reasons])
            )
        return body[key]


def _parse_json_object(response: HTTPResponse | HTTPError) -> dict:
    try:
        body = json.load(response)
    except ValueError:
        return {}
    return body if isinstance(body, dict) else {}


def _to_host_response(
    response: HTTPResponse, requested_version: str | None
) -> HostResponse:
    """Convert an HTTP response. Only a strong ETag or Last-Modified date can validate a range."""
    etag = response.headers.get("ETag")
    version = (
        etag
        if etag and not etag.startswith("W/")
        else response.headers.get("Last-Modified")
    )
    if response.status != HTTPStatus.PARTIAL_CONTENT:
        return HostResponse(response.status, _iter_chunks(response), version=version)
    if not (
        range_match := _CONTENT_RANGE.fullmatch(
            response.headers.get("Content-Range", "")
        )
    ):
        return HostResponse(HTTPStatus.REQUESTED_RANGE_NOT_SATISFIABLE)
    offset, total_bytes = map(int, range_match.groups())
    chunks = _iter_chunks(response, total_bytes - offset)
    return HostResponse(
        response.status, chunks, offset=offset, version=version or requested_version
    )


def _iter_chunks(
    response: HTTPResponse | HTTPError, expected_bytes: int = 0
) -> Iterator[bytes]:
    received_bytes = 0
    try:
        while chunk := response.read(_CHUNK_BYTES):
            received_bytes += len(chunk)
            yield chunk
    except (OSError, HTTPException) as error:
        raise ConnectionError(str(error)) from error
    if received_bytes < (
        expected_bytes or int(response.headers.get("Content-Length", 0))
    ):
        raise ConnectionError("the body ended early")
