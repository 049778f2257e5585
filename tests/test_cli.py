"""Tests for the command-line interface."""

import pytest

from scenecat import cli
from scenecat.sinks.hosts import SignInRefused
from tests.builders import config, feature, product, rectangle, replies, sorted_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_jobs_command_lists_all_jobs_with_descriptions(capsys):
    assert cli.main(["jobs"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(cli.get_available_jobs())
    assert all(line.endswith(".") for line in lines)


def test_job_command_writes_result_table(make_tables, workspace):
    data_dir = make_tables(cdse_products=[product(1)]).data_dir
    assert (
        cli.main(
            [
                "job",
                "s2_name_fields",
                "--data",
                data_dir,
                "--work-dir",
                workspace.location,
            ]
        )
        == 0
    )
    assert sorted_rows(workspace.table("result").read(), "tile") == [("T32TPS",)]


def test_invalid_config_is_reported_without_blocking_valid_configs(
    make_tables, workspace, tmp_path, capsys
):
    data_dir = make_tables(
        cdse_products=[product(1), product(2)],
        aoi_features=[feature(1, "area", rectangle(0, 0, 1, 1))],
        transfer_replies=replies("p1", 200) + replies("p2", 404),
    ).data_dir
    configs = {
        "fetch": config(),
        "list": config(download_sentinel2=False),
        "bad": config(date_end=1),
    }
    (tmp_path / "configs").mkdir()
    for name, text in {**configs, "empty": ""}.items():
        (tmp_path / f"configs/{name}.json").write_text(text)

    dir_args = [
        "--data",
        data_dir,
        "--root",
        str(tmp_path / "root"),
        "--work-dir",
        workspace.location,
    ]
    assert cli.main(["run", str(tmp_path / "configs"), "--replay", *dir_args]) == 1
    assert sorted_rows(workspace.table("result").read(), "action", "status") == [
        ("fetch", "failed"),
        ("fetch", "saved"),
        *[("listed", None)] * 2,
    ]
    assert (
        sorted_rows(
            workspace.table("sentinel_summary").read(), "product_count", "tiles"
        )
        == [(2, "T32TPS")] * 2
    )
    assert sorted_rows(workspace.table("quarantine").read(), "rule_no") == [(0,), (5,)]
    assert "year-month-day" in capsys.readouterr().out
    assert len(list((tmp_path / "root").rglob("*.zip"))) == 1


def test_authentication_error_is_reported_without_traceback(monkeypatch, capsys):
    def raise_auth_error(*_):
        raise SignInRefused("wrong password")

    monkeypatch.setattr(cli.Client, "run", raise_auth_error)
    assert cli.main(["run", "any.json", "--live", "--root", "/nowhere"]) == 1
    assert capsys.readouterr().err == "wrong password\n"
