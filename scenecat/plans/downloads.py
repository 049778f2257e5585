"""Jobs that plan and run downloads.

Files are written under ``root``, which defaults to ``archives`` in ``work_dir``. These jobs replay
the ``transfer_replies`` table; ``workflows.downloading.Downloader`` also accepts a live host.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, substring

from scenecat.missions import CDSE, M2M
from scenecat.operators import fetch
from scenecat.operators.fetch import DESTINATION_KEY
from scenecat.session import materialize
from scenecat.sinks.store import Workspace
from scenecat.sources.tables import Tables
from scenecat.workflows import requests
from scenecat.workflows.downloading import (
    Downloader,
    build_fetch_plans,
    check_landsat_results,
    plan_landsat_fetch,
    plan_s2_fetch,
)
from scenecat.workflows.searching import build_search_criteria


def run_requests(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Validate each request config, run its searches and download files missing from its archive."""
    return requests.run_requests(_create_downloader(spark, data_dir, work_dir, root))


def s2_fetch_plan(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the fetch action per Sentinel result; write ``manifest`` and ``malformed_names``."""
    tables = Tables(spark, data_dir)
    plan = materialize(
        plan_s2_fetch(tables, build_search_criteria(tables, CDSE, "outdir"))
    )
    Workspace(spark, work_dir).publish(
        manifest=fetch.filter_pending_downloads(plan),
        malformed_names=plan.where("action = 'malformed'"),
    )
    return plan.select(
        "search_id", "source_pos", "product_id", *DESTINATION_KEY, "action"
    )


def landsat_fetch_plan(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the fetch action per Landsat result; write ``manifest`` and ``skipped_scenes``."""
    tables = Tables(spark, data_dir)
    plan = plan_landsat_fetch(
        tables, build_search_criteria(tables, M2M, "outdir")
    ).select(
        "search_id", "display_id", "entity_id", "source_pos", *DESTINATION_KEY, "action"
    )
    Workspace(spark, work_dir).publish(
        manifest=fetch.filter_pending_downloads(plan),
        skipped_scenes=plan.where("action IN ('malformed', 'unknown_sensor')"),
    )
    return plan


def landsat_fetch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the found, already archived and pending scenes for each Landsat download."""
    tables = Tables(spark, data_dir)
    criteria = build_search_criteria(tables, M2M, "outdir")
    return fetch.landsat_fetch_counts(criteria, check_landsat_results(tables, criteria))


def landsat_order_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one order batch per Landsat download and sensor."""
    tables = Tables(spark, data_dir)
    plan = plan_landsat_fetch(tables, build_search_criteria(tables, M2M, "outdir"))
    return fetch.landsat_order_batches(plan, tables["download_options"])


def s2_download(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Search the Sentinel catalog and download each missing product into its tile directory."""
    results = _create_downloader(spark, data_dir, work_dir, root).download_s2()
    return results.select(
        *DESTINATION_KEY, "product_id", "status", "tries", "size_bytes", "sha256"
    )


def landsat_download(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Search the Landsat catalog and download each missing scene that has a ticket."""
    results = _create_downloader(spark, data_dir, work_dir, root).download_landsat()
    return results.select(
        *DESTINATION_KEY, "entity_id", "url", "status", "size_bytes", "sha256"
    )


def archive_transfer(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Download each recorded source, with retries, to a file named by its ``source_ref`` hash."""
    downloader = _create_downloader(spark, data_dir, work_dir, root)
    ref_hash = sha2("source_ref", 256)
    manifest = downloader.tables["transfer_replies"].select("source_ref").distinct()
    manifest = manifest.withColumns(
        {"outdir": substring(ref_hash, 1, 2), "rel_path": ref_hash}
    )
    return downloader.transfer(manifest).select(
        "source_ref", "status", "tries", "last_status", "size_bytes", "sha256"
    )


def archive_sync(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Start or resume the downloads for all searches and return the updated inventory."""
    inventory = _create_downloader(spark, data_dir, work_dir, root).sync()
    return inventory.select(*DESTINATION_KEY, "size_bytes", "change")


def archive_repair(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Re-download empty or truncated files, including those that downloads skip as existing."""
    results = _create_downloader(spark, data_dir, work_dir, root).repair()
    return results.selectExpr(
        *DESTINATION_KEY,
        "old_bytes",
        "source_ref",
        "status",
        "size_bytes AS new_bytes",
        "sha256",
    )


def archive_upgrade(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Download replacements for superseded and provisional files; write ``retired_files``."""
    return (
        _create_downloader(spark, data_dir, work_dir, root)
        .upgrade()
        .selectExpr(
            *(
                "outdir",
                "old_path AS rel_path",
                "rel_path AS new_path",
                "source_ref",
                "status",
            ),
            *("size_bytes AS new_bytes", "sha256", "retired"),
        )
    )


def archive_local_copy_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending downloads that can be copied from another archive."""
    tables = Tables(spark, data_dir)
    return fetch.local_copy_plan(
        *build_fetch_plans(tables), tables["archive_inventory"]
    )


def download_volume_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the file count and bytes that pending downloads will add to each archive."""
    tables = Tables(spark, data_dir)
    plans = build_fetch_plans(tables, s2_carry=["content_length"])
    return fetch.download_volume(*plans, tables["download_options"])


def _create_downloader(
    spark: SparkSession, data_dir: str, work_dir: str | None, root: str | None
) -> Downloader:
    return Downloader(Tables(spark, data_dir), Workspace(spark, work_dir), root)
