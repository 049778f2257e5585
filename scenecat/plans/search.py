"""Jobs that run each search in the ``searches`` table and report on the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scenecat.missions import CDSE, M2M
from scenecat.operators import search_reports
from scenecat.operators.cdse_search import cdse_results
from scenecat.operators.criteria import rejected_searches
from scenecat.operators.landsat_search import (
    landsat_results,
    with_datasets,
    with_positions,
)
from scenecat.sinks.hosts import Host
from scenecat.sinks.http import Accounts, HttpHost
from scenecat.sinks.store import Workspace
from scenecat.sources.recorded_searches import RecordedSearches
from scenecat.sources.tables import Tables
from scenecat.workflows.live import harvest_searches, plan_live_fetch
from scenecat.workflows.searching import build_search_criteria


def cdse_search(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the deduplicated products for each CDSE search; write ``rejects``."""
    tables = Tables(spark, data_dir)
    criteria = build_search_criteria(tables, CDSE)
    with Workspace(spark, work_dir).publishing(rejects=rejected_searches(criteria)):
        return cdse_results(criteria, tables["cdse_products"])


def landsat_search(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return each Landsat search's deduplicated scenes in listing order; write ``rejects``."""
    tables = Tables(spark, data_dir)
    criteria = build_search_criteria(tables, M2M)
    with Workspace(spark, work_dir).publishing(rejects=rejected_searches(criteria)):
        return with_positions(landsat_results(criteria, tables["landsat_scenes"]))


def catalog_harvest(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    host: Host | None = None,
) -> DataFrame:
    """Search the live services, fetching beyond their result limits; write ``search_responses``."""
    host = host or HttpHost(Accounts.from_environment())
    workspace = Workspace(spark, work_dir)
    harvest_searches(build_search_criteria(Tables(spark, data_dir)), host, workspace)
    return workspace.table("harvest_totals").read()


def recorded_catalog_harvest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run ``catalog_harvest`` offline by replaying the responses in ``search_exchanges``."""
    host = RecordedSearches(Tables(spark, data_dir)["search_exchanges"])
    return catalog_harvest(spark, data_dir, work_dir, host)


def live_fetch_plan(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    host: Host | None = None,
) -> DataFrame:
    """Search the live services and return each archive's fetch plan; write ``manifest``."""
    host = host or HttpHost(Accounts.from_environment())
    return plan_live_fetch(
        Tables(spark, data_dir), host, Workspace(spark, work_dir)
    ).select(
        "search_id", "item_name", "item_id", "service", "complete", "rel_path", "action"
    )


def recorded_fetch_plan(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run ``live_fetch_plan`` offline by replaying the responses in ``search_exchanges``."""
    host = RecordedSearches(Tables(spark, data_dir)["search_exchanges"])
    return live_fetch_plan(spark, data_dir, work_dir, host)


def landsat_dataset_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each Landsat search to the datasets for its sensors."""
    searches = Tables(spark, data_dir)["searches"].where(col("service") == M2M)
    return with_datasets(searches).select("search_id", "dataset")


def search_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid searches with reasons, to distinguish them from searches with no results."""
    return rejected_searches(build_search_criteria(Tables(spark, data_dir)))


def cdse_search_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the product count and tiles found by each CDSE search."""
    tables = Tables(spark, data_dir)
    criteria = build_search_criteria(tables, CDSE)
    results = cdse_results(criteria, tables["cdse_products"])
    return search_reports.cdse_summary(criteria, results)


def landsat_search_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the scene count, sensors and path/rows found by each Landsat search."""
    tables = Tables(spark, data_dir)
    criteria = build_search_criteria(tables, M2M)
    results = landsat_results(criteria, tables["landsat_scenes"])
    return search_reports.landsat_summary(criteria, results)


def cdse_search_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the cloud and tile filters reduce each CDSE search's results."""
    tables = Tables(spark, data_dir)
    products = tables["cdse_products"]
    return search_reports.cdse_funnel(build_search_criteria(tables, CDSE), products)


def landsat_search_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the cloud, path/row and tier filters reduce each Landsat search's results."""
    tables = Tables(spark, data_dir)
    return search_reports.landsat_funnel(
        build_search_criteria(tables, M2M), tables["landsat_scenes"]
    )


def s2_filter_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what the baseline, footprint and orbit filters remove from each Sentinel-2 search."""
    tables = Tables(spark, data_dir)
    products = tables["cdse_products"]
    return search_reports.filter_attrition(
        build_search_criteria(tables, CDSE), products
    )


def cdse_result_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's position in its search results, which is also the download order."""
    tables = Tables(spark, data_dir)
    products = tables["cdse_products"]
    return search_reports.cdse_result_order(
        build_search_criteria(tables, CDSE), products
    )


def search_result_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hits that a single capped request would return and omit for each search."""
    tables = Tables(spark, data_dir)
    products = tables["cdse_products"]
    return search_reports.capped_hits(
        build_search_criteria(tables), products, tables["landsat_scenes"]
    )
