"""Reports on the versions, processing levels, latency and data quality of catalogued scenes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
    struct,
    when,
)

from scenecat import missions
from scenecat.functions import geometry, names, predicates
from scenecat.functions.dates import seconds_between, utc_month
from scenecat.operators.ranking import exact_percentiles, number_rows


def baseline_conflicts(versions: DataFrame) -> DataFrame:
    """Return the scenes that have more than one processing baseline."""
    baselines = versions.groupBy("scene_key", "baseline").agg(
        count("*").alias("listings")
    )
    scenes = baselines.groupBy("scene_key").agg(
        count("*").alias("n_baselines"),
        F.sum("listings").alias("n_rows"),
        F.min("baseline").alias("lowest_baseline"),
        F.max("baseline").alias("highest_baseline"),
    )
    return scenes.where("n_baselines > 1")


def duplicate_scenes(versions: DataFrame) -> DataFrame:
    """Return all rows of the scenes that occur more than once, numbered in name order."""
    listings = versions.select("source_pos", "scene_key", "name")
    duplicates = number_rows(listings, ["scene_key"], ["name", "source_pos"]).where(
        "group_rows > 1"
    )
    return duplicates.selectExpr(
        *listings.columns, "group_rows AS n_rows", "position + 1 AS version_no"
    )


def baseline_history(versions: DataFrame) -> DataFrame:
    """Return the validity interval in which each baseline was the highest published for its scene."""
    first_published = (
        versions.where("published_at IS NOT NULL")
        .groupBy("scene_key", "baseline")
        .agg(F.min("published_at").alias("valid_from"))
    )
    baseline_window = Window.partitionBy("scene_key").orderBy(desc("baseline"))
    superseded_at = F.min("valid_from").over(
        baseline_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return first_published.withColumn("valid_to", superseded_at).where(
        "valid_to IS NULL OR valid_from < valid_to"
    )


def level_pairing(versions: DataFrame) -> DataFrame:
    """Return each acquisition's latest Level-1C and Level-2A products, and which levels exist."""

    def get_latest_version(product_type: str) -> Column:
        version = struct("baseline", "source_pos", "name")
        return F.max(when(col("product_type") == product_type, version))

    acquisitions = versions.groupBy(
        names.s2_acquisition_key("name").alias("acquisition_key")
    ).agg(
        get_latest_version(missions.LEVEL_1C).alias("l1c"),
        get_latest_version(missions.LEVEL_2A).alias("l2a"),
    )
    return acquisitions.selectExpr(
        "acquisition_key",
        """CASE WHEN l2a IS NULL THEN 'l1c_only' WHEN l1c IS NULL THEN 'l2a_only'
                ELSE 'both' END AS levels""",
        "l1c.name AS l1c_name",
        "l2a.name AS l2a_name",
        "l1c.baseline = l2a.baseline AS same_baseline",
    )


def publication_latency(versions: DataFrame) -> DataFrame:
    """Return exact percentiles of sensing-to-first-publication latency per product type and month."""
    scenes = (
        versions.where("published_at IS NOT NULL")
        .groupBy("scene_key", "product_type")
        .agg(
            F.min("sensing_time").alias("sensed"),
            F.min("published_at").alias("published"),
        )
    )
    latencies = scenes.withColumns(
        {
            "month_start": utc_month("sensed"),
            "latency": seconds_between("sensed", "published"),
        }
    )
    percentiles = {"p50_seconds": 50, "p95_seconds": 95, "max_seconds": 100}
    report = exact_percentiles(
        latencies, ["product_type", "month_start"], "latency", percentiles
    )
    return report.withColumnRenamed("value_count", "scene_count")


def cross_catalog_match(products: DataFrame, scenes: DataFrame) -> DataFrame:
    """Report which catalogs contain each Landsat acquisition, and whether they share a version."""
    mirrored = products.where(col("collection").isin(*missions.SEARCHABLE_COLLECTIONS))
    listings = mirrored.selectExpr("name", "true AS mirrored").union(
        scenes.selectExpr("display_id", "false")
    )
    versions = (
        listings.where(names.has_tokens("name", 4))
        .groupBy("name")
        .agg(
            expr("bool_or(mirrored) AS in_cdse"),
            expr("bool_or(NOT mirrored) AS in_m2m"),
        )
    )
    acquisition_cols = names.landsat_acquisition("name")
    counts = (
        versions.withColumns(acquisition_cols)
        .groupBy(*acquisition_cols)
        .agg(
            count_if("in_cdse").alias("cdse_count"),
            count_if("in_m2m").alias("m2m_count"),
            expr("bool_or(in_cdse AND in_m2m) AS same_version"),
        )
    )
    presence = """CASE WHEN m2m_count = 0 THEN 'cdse_only' WHEN cdse_count = 0 THEN 'm2m_only'
        ELSE 'both' END AS presence"""
    return counts.selectExpr(
        *acquisition_cols, presence, "cdse_count", "m2m_count", "same_version"
    )


def quality_report(products: DataFrame, scenes: DataFrame) -> DataFrame:
    """Count the rows that fail each data quality check, per collection or dataset in both catalogs."""
    is_invalid_cloud = ~predicates.is_valid_cloud().eqNullSafe(True)
    product_checks = {
        "short_name": ~names.s2_well_formed("name"),
        "bad_cloud": is_invalid_cloud,
        "no_geometry": geometry.parse_polygons("footprint").isNull(),
        "unknown_size": predicates.size_or_null("content_length").isNull(),
    }
    scene_checks = {
        "short_name": ~names.landsat_well_formed("display_id"),
        "bad_cloud": is_invalid_cloud,
        "no_geometry": ~geometry.has_bbox(),
        "unknown_sensor": ~names.landsat_satellite("display_id").isin(
            *missions.SENSORS
        ),
    }
    return _count_defects(
        products, missions.CDSE, "collection", "product_id", product_checks
    ).union(_count_defects(scenes, missions.M2M, "dataset", "display_id", scene_checks))


def _count_defects(
    df: DataFrame, service: str, target_col: str, id_col: str, checks: dict[str, Column]
) -> DataFrame:
    flagged = df.withColumns(checks)
    counts = flagged.groupBy(col(target_col).alias("target")).agg(
        count("*").alias("total_rows"),
        (count("*") - count_distinct(id_col)).alias("repeated_id"),
        *(count_if(name).alias(name) for name in checks),
    )
    return counts.unpivot(
        ["target", "total_rows"], None, "check_name", "failed_rows"
    ).select(
        lit(service).alias("service"),
        "target",
        "check_name",
        "failed_rows",
        "total_rows",
    )
