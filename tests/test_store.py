"""Tests for stored tables, atomic file writes and the shared directory."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from scenecat import files
from scenecat.session import get_shared_dir
from scenecat.sinks import store
from tests.builders import sorted_rows


def pairs(spark, *rows):
    return spark.createDataFrame(rows, "key int, value string").coalesce(1)


def test_upsert_keeps_latest_row_per_key_across_compaction(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(store, "MAX_PENDING_UPSERTS", 3)
    table = workspace.table("pairs", ["key"])
    snapshot_df = table.replace(pairs(spark, (1, "a"), (2, "a"), (None, "a")))
    table.upsert(pairs(spark, (2, "b"), (3, "b")))
    table.upsert(pairs(spark, (3, None), (None, "c")))
    assert sorted_rows(table.read()) == [(None, "c"), (1, "a"), (2, "b"), (3, None)]
    assert not table.obsolete_folders()

    table.upsert(pairs(spark, (1, "d")))
    assert sorted_rows(table.read()) == [(None, "c"), (1, "d"), (2, "b"), (3, None)]
    assert len(table.obsolete_folders()) == 4
    assert sorted_rows(snapshot_df) == [(None, "a"), (1, "a"), (2, "a")]


def test_small_upserts_do_not_compact_large_table(spark, workspace, monkeypatch):
    monkeypatch.setattr(store, "MAX_PENDING_UPSERTS", 1)
    table = workspace.table("pairs", ["key"])
    table.replace(spark.range(5_000).selectExpr("int(id) AS key", "uuid() AS value"))
    for value in "ab":
        table.upsert(pairs(spark, (1, value)))
    assert not table.obsolete_folders()


def test_shared_dir_check_raises_when_not_visible_to_executor(tmp_path, monkeypatch):
    with files.sharing(str(tmp_path)) as check_shared:
        check_shared()
        monkeypatch.setattr(files, "exists", lambda location: False)
        with pytest.raises(RuntimeError, match="not shared"):
            check_shared()
    assert not list(tmp_path.iterdir())


def test_failed_write_preserves_previous_table(spark, workspace):
    table = workspace.table("pairs")
    table.replace(pairs(spark, (1, "old")))
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(
            spark.range(2).selectExpr(
                "id", "if(id = 1, raise_error('stopped'), 'x') AS v"
            )
        )
    assert sorted_rows(table.read()) == [(1, "old")]
    assert sorted_rows(table.replace(pairs(spark, (2, "new")))) == [(2, "new")]


def test_reading_missing_table_raises(workspace):
    with pytest.raises(FileNotFoundError):
        workspace.table("nothing").read()


def test_interrupted_write_leaves_no_partial_file(tmp_path):
    with pytest.raises(KeyboardInterrupt), files.whole_file(
        *files.resolve_filesystem(f"file:{tmp_path}/a")
    ) as out:
        out.write(b"half")
        raise KeyboardInterrupt
    assert not list(tmp_path.iterdir())


def test_safe_join_prevents_path_traversal():
    assert files.safe_join("/root", "/a b//", "./c") == "/root/a b/c"
    with pytest.raises(ValueError):
        files.safe_join("/root", "a/../..", "c")


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    def make_fake_session(master, conf):
        checkpoint_dirs = [None]
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: checkpoint_dirs[-1],
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        get_shared_dir(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_session("yarn", {}))
