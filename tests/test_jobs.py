"""Tests that each job with a reference SQL query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor
from importlib import resources

import pytest

from scenecat.cli import get_available_jobs
from scenecat.plans import sql
from tests.comparing import assert_matches_sql, assert_same_table, run_sql

JOBS = get_available_jobs()
SQL_JOBS = sorted(
    name for name in JOBS if resources.files(sql).joinpath(f"{name}.sql").is_file()
)


@pytest.fixture(scope="module")
def results(request, spark, sample_dir):
    """Yield futures for the selected jobs, run concurrently since no single job uses all cores."""

    def run_job(name):
        return JOBS[name](spark, sample_dir).toArrow()

    selected_tests = (
        item for item in request.session.items if "results" in item.fixturenames
    )
    job_names = [item.callspec.params["name"] for item in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_JOBS)
def test_job_matches_reference_sql(results, sample_dir, name):
    assert_same_table(results[name].result(), run_sql(sample_dir, sql.statement(name)))


@pytest.mark.parametrize(
    "name",
    ["run_requests", "landsat_search", "aoi_overlap_clusters", "stream_cdse_upsert"],
)
def test_empty_input_returns_empty_result_with_full_schema(spark, make_tables, name):
    data_dir = make_tables().data_dir
    assert_matches_sql(JOBS[name](spark, data_dir), data_dir, sql.statement(name))
