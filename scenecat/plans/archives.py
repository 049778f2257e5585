"""Jobs that scan archives and audit their contents."""

from pyspark.sql import DataFrame, SparkSession

from scenecat.operators import archive_audit, catalog, layouts
from scenecat.sinks.store import Workspace
from scenecat.sources.inventory import scan_archives
from scenecat.sources.tables import Tables


def archive_rescan(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, root: str = "/"
) -> DataFrame:
    """Rescan all known archives under ``root`` and write the listing to ``scanned_inventory``."""
    outdirs = Tables(spark, data_dir)["archive_inventory"].select("outdir")
    return (
        Workspace(spark, work_dir)
        .table("scanned_inventory")
        .replace(scan_archives(outdirs, root))
    )


def archive_bucketed_inventory(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write ``archive_inventory`` bucketed by archive, for jobs that read from ``work_dir``."""
    workspace = Workspace(spark, work_dir)
    return Tables(spark, data_dir).lay_out(
        "archive_inventory", layouts.INVENTORY, workspace
    )


def archive_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify archived files as valid, empty, truncated, misplaced or absent from the catalogs."""
    tables = Tables(spark, data_dir)
    return archive_audit.reconcile(
        tables["archive_inventory"], tables["cdse_products"], tables["landsat_scenes"]
    )


def archive_superseded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived Sentinel-2 files for which the catalog has a newer baseline."""
    tables = Tables(spark, data_dir)
    versions = catalog.s2_versions(tables["cdse_products"])
    return archive_audit.superseded_files(tables["archive_inventory"], versions)


def landsat_tier_upgrades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each archived real-time Landsat file to the final scene that should replace it."""
    tables = Tables(spark, data_dir)
    return archive_audit.tier_upgrades(
        tables["archive_inventory"], tables["landsat_scenes"]
    )


def archive_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files and report the space used by the redundant copies."""
    return archive_audit.duplicate_files(Tables(spark, data_dir)["archive_inventory"])


def archive_usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up file counts and bytes at every directory level of each archive."""
    return archive_audit.usage_rollup(Tables(spark, data_dir)["archive_inventory"])
