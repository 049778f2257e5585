"""Shared fixtures: the Spark session, the sample data and a factory for per-test tables."""

import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from scenecat.session import build_session
from scenecat.sinks.store import Workspace
from scenecat.sources.tables import SCHEMAS, Tables
from tests.builders import add_file

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session that retries a failed task once and uses a time zone far from UTC."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("scenecat-tests", "local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory containing the sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture
def make_tables(spark: SparkSession, tmp_path: Path) -> Callable[..., Tables]:
    """Return a factory that writes the given rows as tables, leaving all other tables empty."""

    def write_tables(**rows_by_table: list[dict]) -> Tables:
        for name in SCHEMAS:
            add_file(tmp_path / "tables", name, rows_by_table.get(name, []))
        return Tables(spark, tmp_path / "tables")

    return write_tables


@pytest.fixture
def workspace(spark: SparkSession, tmp_path: Path) -> Workspace:
    """Return an empty workspace whose path contains a space."""
    return Workspace(spark, tmp_path / "work space")


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def count_jobs(spark: SparkSession) -> Callable[[Callable[[], object]], int]:
    """Return a function that counts the Spark jobs triggered by an action."""

    def next_job_id() -> int:
        return spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs()

    def count(action: Callable[[], object]) -> int:
        first_job_id = next_job_id()
        action()
        return next_job_id() - first_job_id

    return count


@pytest.fixture
def plan_of(
    capsys: pytest.CaptureFixture, configure: Callable
) -> Callable[[DataFrame], str]:
    """Return a function that executes a small query and returns its final physical plan."""
    configure({"spark.sql.maxMetadataStringLength": "100000"})

    def get_executed_plan(df: DataFrame) -> str:
        df.collect()
        df.explain()
        return re.split(r"\n\+- == Initial Plan", capsys.readouterr().out)[0]

    return get_executed_plan
