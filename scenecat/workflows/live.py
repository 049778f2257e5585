"""Search the live services instead of a local catalog, and plan downloads from their responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set

from scenecat.missions import CDSE, M2M
from scenecat.operators import fetch, search_reports
from scenecat.operators.criteria import rejected_searches
from scenecat.operators.skew import lookup
from scenecat.session import materialize, run_concurrently
from scenecat.sinks.hosts import Host
from scenecat.sinks.store import Workspace
from scenecat.sources.harvest import Harvest, harvest
from scenecat.sources.live_results import LiveResults
from scenecat.sources.services import ServiceClient
from scenecat.sources.tables import Tables
from scenecat.workflows.downloading import plan_landsat_fetch, plan_s2_fetch
from scenecat.workflows.searching import build_search_criteria


def check_credentials(
    host: Host, searches: DataFrame, to_download: bool = False
) -> None:
    """Fail fast with ``SignInRefused`` if sign-in fails for any service in ``searches``."""
    supported_searches = searches.where(col("service").isin(CDSE, M2M))
    for service in sorted(supported_searches.agg(collect_set("service")).first()[0]):
        host.sign_in(service, to_download)


def harvest_searches(criteria: DataFrame, host: Host, workspace: Workspace) -> Harvest:
    """Query the services for all searches. A rerun in the same workspace requests only missing pages.

    Writes the successful pages to ``search_responses`` and their search mapping to
    ``search_pages``, along with the reports ``harvest_totals``, ``failed_requests`` and ``rejects``.
    """
    check_credentials(host, criteria.where("reject_reason IS NULL"))
    result = harvest(criteria, ServiceClient(host, workspace))
    workspace.publish(
        search_responses=result.responses,
        search_pages=result.search_pages,
        harvest_totals=result.totals,
        failed_requests=result.failures,
        rejects=rejected_searches(criteria),
    )
    return result


def fetch_complete_results(
    criteria: DataFrame, host: Host, workspace: Workspace
) -> LiveResults:
    """Return the live results for the searches.

    Raises ``ConnectionError`` if any request failed, because the results would be incomplete.
    A rerun in the same workspace retries only the failed requests.
    """
    result = harvest_searches(criteria, host, workspace)
    if failure := workspace.table("failed_requests").read().first():
        raise ConnectionError(f"a search of {failure.service} failed: {failure.error}")
    return LiveResults(result)


def plan_live_fetch(tables: Tables, host: Host, workspace: Workspace) -> DataFrame:
    """Return one row per search and live result, with the planned action for its archive.

    Writes these rows to ``results``, each with its full ``item``, and the pending ones to
    ``manifest``. In addition to the harvest reports, writes ``sentinel_summary``,
    ``landsat_summary``, ``incomplete_searches`` and ``dropped_items``. Problems listed in these
    reports do not fail the job.
    """
    criteria = build_search_criteria(tables)
    live = LiveResults(harvest_searches(criteria, host, workspace), brief=True)
    totals = workspace.table("harvest_totals").read()
    s2_plan, landsat_plan = run_concurrently(
        tables.spark,
        lambda: materialize(plan_s2_fetch(tables, criteria, live=live)),
        lambda: plan_landsat_fetch(tables, criteria, live),
    )
    items = _join_item_details(
        s2_plan, totals, live.products, CDSE, "name", "product_id"
    ).union(
        _join_item_details(
            landsat_plan, totals, live.scenes, M2M, "display_id", "entity_id"
        )
    )
    with workspace.publishing(
        sentinel_summary=search_reports.cdse_summary(criteria, s2_plan),
        landsat_summary=search_reports.landsat_summary(criteria, landsat_plan),
        incomplete_searches=totals.where("NOT complete"),
        dropped_items=live.dropped,
    ):
        results = workspace.table("results").replace(items)
        workspace.publish(manifest=fetch.filter_pending_downloads(results).drop("item"))
    return results


def _join_item_details(
    plan: DataFrame,
    totals: DataFrame,
    items: DataFrame,
    service: str,
    name_col: str,
    id_col: str,
) -> DataFrame:
    """Add the ``complete`` flag and ``item`` payload, joining payloads last to shuffle them once."""
    flagged_plan = lookup(plan, totals.select("search_id", "complete"), ["search_id"])
    return lookup(
        flagged_plan, items.select("source_pos", "item"), ["source_pos"]
    ).selectExpr(
        "search_id",
        f"{name_col} AS item_name",
        f"{id_col} AS item_id",
        f"'{service}' AS service",
        "outdir",
        "if(outdir IS NULL, NULL, rel_path) AS rel_path",
        "action",
        "item",
        "complete",
    )
