"""Tests for file transfers under failures, task retries and restarts, and for archive scans."""

import hashlib
import json

import pytest

from scenecat import files
from scenecat.sinks.drafts import Draft
from scenecat.sinks.hosts import RecordedHost, HostResponse
from scenecat.sinks.receipt_logs import MAX_LOGGED_BYTES
from scenecat.sinks.transfer import transfer
from scenecat.sources.inventory import scan_archives
from scenecat.sources.tables import SCHEMAS
from tests.builders import replies, sorted_rows


def make_manifest(spark, *sources):
    return spark.createDataFrame(
        [(s, "/out dir", f"x/{s}") for s in sources],
        ["source_ref", "outdir", "rel_path"],
    )


def make_recorded_host(spark, *response_sequences):
    rows = [row for responses in response_sequences for row in reversed(responses)]
    return RecordedHost(spark.createDataFrame(rows, SCHEMAS["transfer_replies"]))


def read_file_contents(root):
    return {path.name: path.read_bytes() for path in root.rglob("*") if path.is_file()}


def test_retries_only_server_errors_and_saves_only_valid_responses(
    spark, workspace, tmp_path
):
    host = make_recorded_host(
        spark,
        replies("at_once.gz", 200, 500),
        replies("empty", 200, 200, body=b""),
        replies("last_chance", 500, 502, 503, 504, None, 200),
        replies("refused", 503, 404, 200),
        replies("runs_out", None),
        replies("too_late", *[500] * 6, 200),
        replies("../../../escape", 200),
    )
    sources = [
        "../../../escape",
        "at_once.gz",
        "empty",
        "last_chance",
        "refused",
        "runs_out",
        "too_late",
        "unknown",
    ]
    results_df = transfer(
        make_manifest(spark, *sources), host, tmp_path / "root", workspace
    )
    digest = hashlib.sha256(b"data").hexdigest()
    assert sorted_rows(
        results_df,
        "source_ref",
        "status",
        "tries",
        "last_status",
        "size_bytes",
        "sha256",
    ) == [
        ("../../../escape", "failed", 0, None, None, None),
        ("at_once.gz", "saved", 1, 200, 4, digest),
        ("empty", "failed", 1, 200, None, None),
        ("last_chance", "saved", 6, 200, 4, digest),
        ("refused", "failed", 2, 404, None, None),
        ("runs_out", "failed", 1, None, None, None),
        ("too_late", "failed", 6, 500, None, None),
        ("unknown", "failed", 0, None, None, None),
    ]
    assert read_file_contents(tmp_path / "root") == {
        "at_once.gz": b"data",
        "last_chance": b"data",
    }


def test_rerun_fetches_only_missing_or_empty_files(spark, workspace, tmp_path):
    root = tmp_path / "root"
    manifest = make_manifest(spark, "a", "b", "c")
    transfer(
        manifest, make_recorded_host(spark, replies("a", 500, 200)), root, workspace
    )
    (root / "out dir/x/b").write_bytes(b"")
    (root / "out dir/x/c").write_bytes(b"by hand")
    new_host = make_recorded_host(
        spark, *(replies(source, 200, body=b"newer") for source in "abc")
    )
    results_df = transfer(manifest, new_host, root, workspace)
    assert sorted_rows(
        results_df, "source_ref", "status", "tries", "size_bytes", "resumed"
    ) == [
        ("a", "saved", 2, 4, True),
        ("b", "saved", 1, 5, False),
        ("c", "saved", 0, 7, True),
    ]
    assert read_file_contents(root) == {"a": b"data", "b": b"newer", "c": b"by hand"}


def test_task_retry_skips_completed_transfers_and_reports_same_results(
    spark, workspace, tmp_path
):
    host = make_recorded_host(spark, *(replies(source, 500, 200) for source in "abcd"))
    replay = host.opener()
    request_log = tmp_path / "asked"
    request_log.touch()

    def fail_on_third_source(item):
        requested_sources = request_log.read_text() + item["source_ref"]
        request_log.write_text(requested_sources)
        if len(requested_sources) == 3:
            raise RuntimeError("the executor is lost")
        return replay(item)

    host.connections, host.opener = 1, lambda: fail_on_third_source
    results_df = transfer(
        make_manifest(spark, *"abcd"), host, tmp_path / "root", workspace
    )
    assert sorted_rows(results_df, "status", "tries") == [("saved", 2)] * 4
    assert results_df.where("resumed").count() == 2
    assert len(request_log.read_text()) == 5


def test_small_files_share_one_receipt_log_per_task(spark, workspace, tmp_path):
    large = replies("large", 500, 200, body=bytes(MAX_LOGGED_BYTES + 1))
    host = make_recorded_host(
        spark, large, *(replies(source, 500, 200) for source in "abcd")
    )
    host.connections = 1
    manifest = make_manifest(spark, "large", *"abcd")
    for resumed in (False, True):
        results_df = transfer(manifest, host, tmp_path / "root", workspace)
        assert (
            sorted_rows(results_df, "tries", "last_status", "resumed")
            == [(2, 200, resumed)] * 5
        )
    receipts = read_file_contents(tmp_path / "work space/receipts")
    assert sorted(name.rpartition(".")[2] for name in receipts) == ["json", "log"]


def test_resume_uses_latest_complete_receipt_per_file(spark, workspace, tmp_path):
    root = tmp_path / "root"
    manifest = make_manifest(spark, "again", "torn")
    host = make_recorded_host(
        spark, replies("again", 200), replies("torn", 200, body=b"cut")
    )
    transfer(manifest.where("source_ref = 'torn'"), host, root, workspace)
    (receipt,) = (path for path in tmp_path.glob("*/receipts/**/*") if path.is_file())
    receipt.write_bytes(receipt.read_bytes()[:-1])
    transfer(manifest, host, root, workspace)
    (root / "out dir/x/again").write_bytes(b"")
    transfer(
        manifest,
        make_recorded_host(spark, replies("again", 503, 200, body=b"anew")),
        root,
        workspace,
    )
    results_df = transfer(manifest, host, root, workspace)
    assert sorted_rows(results_df, "source_ref", "tries", "sha256", "resumed") == [
        ("again", 2, hashlib.sha256(b"anew").hexdigest(), True),
        ("torn", 0, hashlib.sha256(b"cut").hexdigest(), True),
    ]


def test_duplicate_and_null_manifest_rows_give_same_results_on_rerun(
    spark, workspace, tmp_path
):
    path_variants = [
        ("a", outdir, "x/é\t\n}") for outdir in ("/out", "/out", "out/", "/./out//")
    ]
    manifest = spark.createDataFrame(
        [*path_variants, (None, "/out", "none")], ["source_ref", "outdir", "rel_path"]
    )
    host = make_recorded_host(spark, replies("a", 500, 200))
    host.connections = 1
    for expected_fetches in (1, 0):
        results_df = transfer(manifest, host, tmp_path / "root", workspace)
        assert sorted_rows(results_df, "status", "tries") == [
            ("failed", 0),
            *[("saved", 2)] * 4,
        ]
        assert (
            results_df.where("status = 'saved' AND NOT resumed").count()
            == expected_fetches
        )
    assert transfer(manifest.limit(0), host, tmp_path / "root", workspace).isEmpty()


def test_temp_path_is_generated_only_when_data_is_received(tmp_path, monkeypatch):
    fs, directory = files.resolve_filesystem(str(tmp_path))
    calls, draft_path = [], files.draft_path
    monkeypatch.setattr(
        files, "draft_path", lambda path: calls.append(path) or draft_path(path)
    )
    for body in (b"", b"never finished"):
        with Draft(fs, f"{directory}/file", fs, f"{directory}/stem") as draft:
            draft.receive(HostResponse(200, [body]))
        assert len(calls) == bool(body) and not read_file_contents(tmp_path)


def test_receipt_contains_only_saved_file_metadata(spark, workspace, tmp_path):
    host = make_recorded_host(spark, replies("a", 500, 200))
    transfer(make_manifest(spark, "a"), host, tmp_path / "root", workspace)
    (receipt_log,) = read_file_contents(tmp_path / "work space/receipts").values()
    assert json.loads(receipt_log.partition(b"\t")[2]) == {
        "status": "saved",
        "tries": 2,
        "last_status": 200,
        "size_bytes": 4,
        "sha256": hashlib.sha256(b"data").hexdigest(),
    }


def test_safe_join_normalizes_paths_and_rejects_unsafe_segments():
    assert files.safe_join("/root", "", "./") == "/root"
    assert files.safe_join("/", "/a//", "./..b") == "/a/..b"
    for parts in (("a", "../b"), ("..", ""), ("a\0", "b")):
        with pytest.raises(ValueError):
            files.safe_join("/root", *parts)


def test_scan_archives_lists_all_files_recursively(spark, tmp_path):
    sizes = {
        "top.log": 1,
        "S/é x/empty.zip": 0,
        "S/_a/.b/c%20d": 2,
        "S/k=v/deep/er/f.zip": 3,
    }
    for rel_path, size in sizes.items():
        path = tmp_path / "vault 1" / rel_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(bytes(size))
    (tmp_path / "vault 1/hollow").mkdir()
    (tmp_path / "vault 1/loop").symlink_to(tmp_path)
    outdirs_df = spark.createDataFrame(
        [("/vault 1",), ("/vault 1",), ("/missing",), ("..",), (None,)], "outdir string"
    )
    inventory_df = scan_archives(outdirs_df, tmp_path)
    assert sorted_rows(inventory_df, "rel_path", "size_bytes") == sorted(sizes.items())
    assert inventory_df.columns == ["outdir", "rel_path", "size_bytes", "modified_at"]
