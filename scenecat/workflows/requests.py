"""Run submitted request configs end to end: validate, search both services and download."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from scenecat.missions import CDSE, M2M
from scenecat.operators import fetch, requests, search_reports
from scenecat.operators.criteria import rejected_searches, resolve_searches
from scenecat.operators.fetch import DESTINATION_KEY
from scenecat.operators.skew import lookup
from scenecat.session import materialize, run_concurrently
from scenecat.sources.live_results import LiveResults
from scenecat.workflows.downloading import (
    Downloader,
    union_manifests,
    plan_landsat_fetch,
    plan_s2_fetch,
)


def run_requests(downloader: Downloader, live: LiveResults | None = None) -> DataFrame:
    """Run the downloader's ``request_configs`` and return one row per request and result.

    ``action`` comes from the fetch plan, or is ``listed`` for search-only requests. ``status`` is
    the transfer status for rows with action ``fetch``. Writes the workspace tables ``quarantine``,
    ``rejects``, ``sentinel_summary``, ``landsat_summary``, ``orders`` and ``transfers``.

    If given, ``live`` results for the same requests are used instead of the catalogs.
    """
    tables = downloader.tables
    features = tables["aoi_features"]
    validated = materialize(
        requests.validate_configs(tables["request_configs"], features)
    )
    criteria = resolve_searches(
        requests.as_searches(requests.valid_requests(validated)), features
    )

    def plan_s2() -> tuple[DataFrame, DataFrame]:
        plan = materialize(plan_s2_fetch(tables, criteria, live=live))
        return plan, downloader.s2_manifest(plan)

    def plan_landsat() -> tuple[DataFrame, DataFrame]:
        plan = plan_landsat_fetch(tables, criteria, live)
        return plan, downloader.landsat_manifest(plan)

    (s2_plan, landsat_plan), manifests = zip(
        *run_concurrently(tables.spark, plan_s2, plan_landsat)
    )
    reports = {
        "rejects": rejected_searches(criteria),
        "sentinel_summary": search_reports.cdse_summary(criteria, s2_plan),
        "landsat_summary": search_reports.landsat_summary(criteria, landsat_plan),
        "orders": fetch.landsat_order_items(landsat_plan, tables["download_options"]),
    }
    reports = {
        name: df.withColumnRenamed("search_id", "request_id")
        for name, df in reports.items()
    }
    with downloader.workspace.publishing(
        quarantine=requests.invalid_requests(validated), **reports
    ):
        outcomes = downloader.transfer(union_manifests(*manifests))

    items = _select_request_items(s2_plan, CDSE, "name").union(
        _select_request_items(landsat_plan, M2M, "display_id")
    )
    statuses = outcomes.select(*DESTINATION_KEY, lit("fetch").alias("action"), "status")
    return lookup(items, statuses, [*DESTINATION_KEY, "action"], "left").select(
        "request_id", "service", "source_pos", "item_name", "action", "status"
    )


def _select_request_items(plan: DataFrame, service: str, name_col: str) -> DataFrame:
    return plan.selectExpr(
        "search_id AS request_id",
        f"'{service}' AS service",
        "source_pos",
        f"{name_col} AS item_name",
        "action",
        *DESTINATION_KEY,
    )
