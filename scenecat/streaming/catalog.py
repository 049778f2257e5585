"""Streaming queries over catalog listings and search responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from scenecat import missions
from scenecat.functions.dates import utc_date
from scenecat.functions.predicates import is_valid_cloud
from scenecat.operators import catalog
from scenecat.operators.cdse_search import cdse_hits
from scenecat.sinks.catalogs import PRODUCTS_SPEC, StoredCatalog
from scenecat.sinks.store import Workspace
from scenecat.streaming import runs
from scenecat.streaming.repeats import deduplicate_by_key


def upsert_products(responses: DataFrame, workspace: Workspace) -> DataFrame:
    """Upsert a stream of responses into the workspace's product catalog and return the catalog."""
    product_catalog = StoredCatalog(workspace, PRODUCTS_SPEC)
    runs.for_each_batch(responses, workspace, PRODUCTS_SPEC.name, product_catalog.merge)
    if not product_catalog.table.exists():
        product_catalog.merge(workspace.spark.createDataFrame([], responses.schema))
    return product_catalog.table.read()


def latest_baselines(products: DataFrame) -> DataFrame:
    """Aggregate the latest version, row count and distinct baseline count per Sentinel-2 scene."""
    version = struct("baseline", "source_pos", "product_id").alias("version")
    versions_df = catalog.s2_versions(products).select("scene_key", "baseline", version)
    scenes_df = (
        _with_first_seen_markers(versions_df, "scene_key", "baseline")
        .groupBy("scene_key")
        .agg(
            F.max("version").alias("newest"),
            count("version").alias("n_rows"),
            count("first_sighting").alias("n_baselines"),
        )
    )
    return scenes_df.select("scene_key", "newest.*", "n_rows", "n_baselines")


def daily_tile_counts(products: DataFrame) -> DataFrame:
    """Aggregate listing count, distinct product count and minimum cloud cover per tile and day."""
    group_keys = ("tile_id", "sensing_date")
    listings_df = catalog.tiled_products(products, *missions.S2_PRODUCT_TYPES).select(
        "tile_id",
        utc_date("sensing_time").alias("sensing_date"),
        "product_id",
        "cloud_cover",
    )
    return (
        _with_first_seen_markers(listings_df, *group_keys, "product_id")
        .groupBy(*group_keys)
        .agg(
            count_if(col("first_sighting").isNull()).alias("listing_count"),
            count("first_sighting").alias("product_count"),
            F.min(when(is_valid_cloud(), col("cloud_cover"))).alias("min_cloud"),
        )
    )


def search_alerts(criteria: DataFrame, products: DataFrame) -> DataFrame:
    """Emit one alert per saved search and matching product published after its submission."""
    published_df = products.where("published_at IS NOT NULL")
    hits_df = cdse_hits(criteria, published_df, carry=["submitted_at", "outdir"])
    alerts_df = hits_df.where("published_at > submitted_at").select(
        "search_id", "product_id", "outdir"
    )
    return deduplicate_by_key(alerts_df, ["search_id", "product_id"])


def _with_first_seen_markers(df: DataFrame, *columns: str) -> DataFrame:
    """Add one marker row, with ``first_sighting`` true, for each distinct value of ``columns``.

    Counting the markers gives an exact distinct count, using one state entry per value instead of
    one growing set per group.
    """
    markers_df = deduplicate_by_key(df.select(*columns), columns).withColumn(
        "first_sighting", lit(True)
    )
    return df.unionByName(markers_df, allowMissingColumns=True)
