"""Jobs that help choose date ranges, cloud limits, orbits and budgets for future searches."""

from pyspark.sql import DataFrame, SparkSession

from scenecat.operators import catalog, coverage, dedup, models, sketches, time_series
from scenecat.sources.tables import Tables


def tile_monthly_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize imagery availability, cloud cover and size per tile and month."""
    return time_series.monthly_availability(Tables(spark, data_dir)["cdse_products"])


def tile_clear_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than 30 days in which a tile has no clear observation."""
    return time_series.find_clear_day_gaps(Tables(spark, data_dir)["cdse_products"])


def clearest_scenes_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three least cloudy deduplicated products per tile and month, for composites."""
    versions = catalog.s2_versions(Tables(spark, data_dir)["cdse_products"])
    return time_series.clearest_per_month(
        dedup.flag_duplicate_versions(versions).where("kept")
    )


def cloud_limit_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products, days and bytes available per tile at each cloud limit."""
    return time_series.cloud_limit_tradeoff(Tables(spark, data_dir)["cdse_products"])


def tile_series_thinning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each tile's clear products to a series spaced at least ten days apart."""
    return time_series.downsample_series(Tables(spark, data_dir)["cdse_products"])


def s2_orbit_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tile coverage per relative orbit, to help choose a search's orbit list."""
    return coverage.orbit_coverage(
        catalog.s2_versions(Tables(spark, data_dir)["cdse_products"])
    )


def search_window_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the requested date ranges per AOI so that each period is harvested only once."""
    return time_series.merge_search_windows(Tables(spark, data_dir)["searches"])


def approx_cloud_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cloud cover quantiles for each tile and path/row."""
    tables = Tables(spark, data_dir)
    return sketches.estimate_cloud_quantiles(
        tables["cdse_products"], tables["landsat_scenes"]
    )


def approx_busy_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tiles that account for roughly 1% or more of the catalog."""
    return sketches.find_frequent_tiles(Tables(spark, data_dir)["cdse_products"])


def cloud_cover_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict cloud cover from location and season for 2024 onward, alongside actual values."""
    return models.forecast_cloud_cover(Tables(spark, data_dir)["cdse_products"])


def product_size_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sizes for products from 2024 onward and for those with no size in the catalog."""
    return models.predict_sizes(Tables(spark, data_dir)["cdse_products"])


def tile_cloud_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tiles into four groups by seasonality, to share a download season and cloud limit."""
    return models.cloud_regimes(Tables(spark, data_dir)["cdse_products"])
