"""Tests for resuming interrupted downloads, using a fake HTTP host and synthetic files."""

import hashlib
import io
import random
import sys
from urllib.error import HTTPError

import pytest
from pyspark import cloudpickle

from scenecat.sinks import drafts, transfer
from scenecat.sinks.http import HttpHost
from tests.builders import sorted_rows

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BODY, OTHER_BODY = (random.Random(seed).randbytes(1_000) for seed in (42, 43))
MANIFEST_ITEM = {
    "source_ref": "https://host.invalid/a",
    "outdir": "out",
    "rel_path": "a.zip",
}


class FlakyHost:
    """Fake host that serves range requests for one file, truncating each at ``max_bytes``."""

    def __init__(self, max_bytes, body=BODY, **headers):
        self.stamina = max_bytes
        self.body = body
        self.headers = headers or {"ETag": '"1"'}
        self.starts = []

    def __call__(self, request, timeout):
        start = int(request.get_header("Range", "0").strip("bytes=-"))
        start *= request.get_header("If-range") in self.headers.values()
        self.starts.append(start)
        if start >= len(self.body):
            raise HTTPError(request.full_url, 416, "", {}, io.BytesIO())
        response = io.BytesIO(self.body[start : start + self.stamina])
        size = len(self.body)
        response.status = 206 if start else 200
        response.headers = self.headers | {"Content-Length": size - start}
        response.headers["Content-Range"] = f"bytes {start}-{size - 1}/{size}"
        return response


@pytest.fixture
def fetch(tmp_path):
    """Provide a function that downloads as a task would and returns (status, archive contents)."""

    def run_fetch(host):
        archive = transfer._Archive(
            str(tmp_path / "root"), str(tmp_path / "receipts"), ()
        )
        result = archive.fetch(
            MANIFEST_ITEM, HttpHost(send=host, backoff_seconds=0).opener()
        )
        assert result.sha256 in (None, hashlib.sha256(host.body).hexdigest())
        return result.status, [
            path.read_bytes() for path in tmp_path.glob("root/out/*")
        ]

    return run_fetch


def test_transfer_resumes_after_each_interruption(spark, workspace, tmp_path):
    host = HttpHost(send=FlakyHost(300), backoff_seconds=0)
    results_df = transfer.transfer(
        spark.createDataFrame([MANIFEST_ITEM]), host, tmp_path, workspace
    )
    assert sorted_rows(
        results_df, "status", "tries", "last_status", "size_bytes", "sha256"
    ) == [("saved", 4, 206, 1_000, hashlib.sha256(BODY).hexdigest())]
    assert [path.read_bytes() for path in (tmp_path / "out").iterdir()] == [BODY]


@pytest.mark.parametrize(
    "headers", [{"ETag": '"1"'}, {"ETag": 'W/"1"', "Last-Modified": "May"}]
)
def test_later_runs_resume_from_stored_offset(fetch, headers):
    host = FlakyHost(70, **headers)
    assert [fetch(host) for _ in range(3)] == [
        ("failed", []),
        ("failed", []),
        ("saved", [BODY]),
    ]
    assert host.starts == [*range(0, 1_000, 70)]


def test_resumes_from_last_checkpoint_after_task_crash(fetch, monkeypatch, tmp_path):
    monkeypatch.setattr(drafts, "BOOKMARK_BYTES", 400)
    with monkeypatch.context() as crash_patch:
        crash_patch.setattr(drafts.Draft, "close", lambda draft: None)
        fetch(FlakyHost(100))
    host = FlakyHost(1_000)
    assert fetch(host)[0] == "saved"
    assert (host.starts, (tmp_path / "root/out/a.zip").read_bytes()) == ([400], BODY)


@pytest.mark.parametrize(
    ("later", "starts"),
    [
        (FlakyHost(1_000, OTHER_BODY, ETag='"2"'), [0]),
        (FlakyHost(1_000, BODY[:500]), [600, 0]),
    ],
    ids=["changed", "shorter"],
)
def test_download_restarts_when_source_changes(fetch, later, starts):
    fetch(FlakyHost(100))
    assert (fetch(later), later.starts) == (("saved", [later.body]), starts)


def test_partial_file_is_discarded_on_checksum_mismatch(fetch, tmp_path):
    fetch(FlakyHost(100))
    (partial_path,) = tmp_path.glob("receipts/*/*.part")
    partial_path.write_bytes(OTHER_BODY[:600])
    host = FlakyHost(1_000)
    assert (fetch(host), host.starts) == (("saved", [BODY]), [600, 0])


def test_download_is_not_resumed_without_strong_validator(fetch, tmp_path):
    host = FlakyHost(600, ETag='W/"1"')
    assert (fetch(host), host.starts) == (("failed", []), [0] * 6)
    assert not list(tmp_path.glob("receipts/*/*"))
