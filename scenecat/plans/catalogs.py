"""Jobs that parse, deduplicate and profile entire catalogs."""

from pyspark.sql import DataFrame, SparkSession

from scenecat.operators import (
    catalog,
    coverage,
    dedup,
    layouts,
    scene_reports,
    sketches,
)
from scenecat.operators.landsat_search import deduplicate_scenes
from scenecat.session import materialize
from scenecat.sinks.store import Workspace
from scenecat.sources.tables import Tables


def s2_name_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each Sentinel-2 product name into its fields, scene key and archive path."""
    return catalog.s2_name_fields(Tables(spark, data_dir)["cdse_products"])


def s2_malformed_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that cannot be archived because their name ends before the tile field."""
    products = Tables(spark, data_dir)["cdse_products"]
    return catalog.malformed_names(products).select(
        "source_pos", "product_id", "name", "collection"
    )


def cdse_searchable_catalog(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    rows_per_group: int = layouts.ROW_GROUP_ROWS,
) -> DataFrame:
    """Write ``cdse_products`` to ``work_dir``, organized by collection, month and location."""
    layout = layouts.PRODUCTS._replace(rows_per_group=rows_per_group)
    return Tables(spark, data_dir).lay_out(
        "cdse_products", layout, Workspace(spark, work_dir)
    )


def landsat_searchable_catalog(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    rows_per_group: int = layouts.ROW_GROUP_ROWS,
) -> DataFrame:
    """Write ``landsat_scenes`` to ``work_dir``, organized by dataset, month and location."""
    layout = layouts.SCENES._replace(rows_per_group=rows_per_group)
    return Tables(spark, data_dir).lay_out(
        "landsat_scenes", layout, Workspace(spark, work_dir)
    )


def landsat_id_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each Landsat display ID into its sensor, path/row, tier, dataset and archive path."""
    return catalog.landsat_id_fields(Tables(spark, data_dir)["landsat_scenes"])


def s2_latest_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Sentinel-2 catalog without versions superseded by a newer processing baseline."""
    latest = dedup.keep_latest_baseline(_versions(spark, data_dir))
    return latest.select("source_pos", "product_id", "scene_key", "baseline")


def s2_footprint_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop Sentinel-2 versions almost entirely covered by a larger version of the same scene."""
    flagged = dedup.flag_duplicate_versions(
        _versions(spark, data_dir), by_baseline=False
    )
    return flagged.where("kept").select("source_pos", "product_id", "scene_key")


def s2_curated_catalog(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report why each Sentinel-2 row is kept or dropped.

    Writes kept rows to ``curated_products`` and malformed rows to ``quarantine``.
    """
    products = Tables(spark, data_dir)["cdse_products"]
    classified = materialize(dedup.classify_products(products))
    Workspace(spark, work_dir).publish(
        curated_products=classified.where("verdict = 'kept'").select(products.columns),
        quarantine=classified.where("verdict = 'malformed'").select(products.columns),
    )
    return classified.select("source_pos", "scene_key", "verdict", "beaten_by")


def s2_overlap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the footprint overlap for each pair of versions of a scene."""
    return coverage.overlap_pairs(_versions(spark, data_dir))


def s2_baseline_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scenes listed under multiple processing baselines."""
    return scene_reports.baseline_conflicts(_versions(spark, data_dir))


def s2_duplicate_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all versions of each duplicated scene, ordered by name."""
    return scene_reports.duplicate_scenes(_versions(spark, data_dir))


def s2_baseline_lost_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scenes that lose over 5% of their coverage when only the latest baseline is kept."""
    return coverage.find_baseline_coverage_loss(_versions(spark, data_dir))


def s2_baseline_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the period when each baseline was a scene's latest, for reproducing past searches."""
    return scene_reports.baseline_history(_versions(spark, data_dir))


def s2_level_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the Level-1C and Level-2A products of each acquisition, including unmatched ones."""
    return scene_reports.level_pairing(_versions(spark, data_dir))


def publication_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure scene publication latency, which sets the lookback window for recurring searches."""
    return scene_reports.publication_latency(_versions(spark, data_dir))


def approx_distinct_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct Sentinel-2 scenes, products and tiles by month, by year and overall."""
    return sketches.estimate_distinct_counts(_versions(spark, data_dir))


def landsat_scene_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate Landsat scenes, keeping each scene's last record at the position of its first."""
    return deduplicate_scenes(Tables(spark, data_dir)["landsat_scenes"])


def landsat_cross_catalog_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which Landsat acquisitions are present in each of the two catalogs."""
    tables = Tables(spark, data_dir)
    return scene_reports.cross_catalog_match(
        tables["cdse_products"], tables["landsat_scenes"]
    )


def catalog_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data quality issues that cause missing or duplicate search results."""
    tables = Tables(spark, data_dir)
    return scene_reports.quality_report(
        tables["cdse_products"], tables["landsat_scenes"]
    )


def _versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.s2_versions(Tables(spark, data_dir)["cdse_products"])
