"""The download host interface used by transfers, and a host that replays recorded responses."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any, NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sort_array, struct

from scenecat.operators.ranking import top_n_per_group
from scenecat.operators.runtime_filter import build_bloom_filter
from scenecat.operators.skew import lookup

# Retry policy: the retryable server errors, and one initial attempt plus five retries.
RETRY_STATUSES = (500, 502, 503, 504)
MAX_ATTEMPTS = 6


class SignInRefused(ValueError):
    """Raised when a service rejects the credentials."""


class HostResponse(NamedTuple):
    """A host's response to one attempt; ``status`` is None if the connection failed.

    Reading ``chunks`` raises ``ConnectionError`` if the connection drops. ``fault`` describes an
    invalid response, regardless of its status; a ``transient`` fault may succeed on retry.
    ``message`` is the host's own error message, if any.

    The chunks start at byte ``offset`` of the source. Resuming a download requires a ``version``.
    """

    status: int | None
    chunks: Iterable[bytes] = ()
    fault: str | None = None
    transient: bool = False
    message: str | None = None
    offset: int = 0
    version: str | None = None

    @property
    def retryable(self) -> bool:
        """Whether the request may succeed on retry."""
        return self.transient or self.status is None or self.status in RETRY_STATUSES

    @property
    def error(self) -> str:
        """The error message to report if this is the final attempt."""
        status_text = f"HTTP {self.status}" if self.status else "no connection"
        return f"{status_text}: {self.fault}" if self.fault else status_text


Opener = Callable[[dict[str, Any]], Iterator[HostResponse]]


class Host(Protocol):
    """The interface that ``transfer`` requires of a download host."""

    # Maximum number of concurrent transfers; None means one per core.
    connections: int | None

    # Live hosts may recover from a malformed response and limit pagination; recorded ones do not.
    live: bool

    def sign_in(self, service: str, to_download: bool = False) -> None:
        """Raise ``SignInRefused`` if the service denies search or download access."""

    def prepare(self, manifest: DataFrame) -> DataFrame:
        """Add the columns that the opener needs to the manifest."""

    def opener(self) -> Opener:
        """Return a task-side function that yields one response per attempt for a manifest row.

        Before each attempt, the row's optional ``resume_point`` reports the download's progress.
        """


class RecordedHost:
    """Replays the ``transfer_replies`` table, for dry runs and offline runs."""

    connections, live = None, False

    def __init__(self, replies: DataFrame):
        self._replies = replies

    def sign_in(self, service: str, to_download: bool = False) -> None:
        """Do nothing; recorded responses require no authentication."""

    def prepare(self, manifest: DataFrame) -> DataFrame:
        """Join each row to its responses. A Bloom filter drops most others during the scan."""
        candidate_replies = self._replies.where(
            build_bloom_filter(manifest.select("source_ref"))
        )
        return with_replies(manifest, candidate_replies, "source_ref")

    def opener(self) -> Opener:
        """Return an opener that replays a row's recorded responses in order."""
        return _replay_responses


def with_replies(manifest: DataFrame, replies: DataFrame, key: str) -> DataFrame:
    """Add a ``replies`` array with the first ``MAX_ATTEMPTS`` responses for each row's ``key``."""
    first_replies = top_n_per_group(replies, [key], ["attempt"], MAX_ATTEMPTS, "try_no")
    sorted_replies = sort_array(collect_list(struct("try_no", "http_status", "body")))
    return lookup(
        manifest,
        first_replies.groupBy(key).agg(sorted_replies.alias("replies")),
        [key],
        "left",
    )


def _replay_responses(item: dict[str, Any]) -> Iterator[HostResponse]:
    for reply in item["replies"] or ():
        yield HostResponse(reply["http_status"], [reply["body"] or b""])
