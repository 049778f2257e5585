"""Time series operations on tiles and search date ranges.

Rows are aggregated to one per day before any window function or array aggregation, so group size
is bounded by the number of days even for heavily skewed tiles or AOIs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    dayofmonth,
    explode,
    expr,
    lag,
    lit,
    max_by,
    row_number,
    sort_array,
    struct,
    when,
)

from scenecat import missions
from scenecat.functions import names
from scenecat.functions.dates import utc_date, utc_month
from scenecat.functions.predicates import (
    cdse_cloud_passes,
    is_clear,
    is_valid_cloud,
    size_or_null,
)
from scenecat.operators.catalog import tiled_products
from scenecat.operators.ranking import top_n_per_group

CLOUD_LIMITS = range(10, 101, 10)


def monthly_availability(products: DataFrame) -> DataFrame:
    """Aggregate counts, cloud cover and size of deduplicated products per tile, level and month."""
    fields = (
        "tile_id",
        "product_type",
        "sensing_time",
        "cloud_cover",
        "content_length",
    )
    latest = max_by(struct(*fields), struct("modified_at", "source_pos")).alias(
        "latest"
    )
    deduplicated = (
        tiled_products(products, *missions.S2_PRODUCT_TYPES)
        .groupBy("product_id")
        .agg(latest)
    )
    clear_day = when(is_clear(), dayofmonth(utc_date("sensing_time")))
    with_month = deduplicated.select("latest.*").withColumns(
        {"month_start": utc_month("sensing_time"), "clear_day": clear_day}
    )
    return with_month.groupBy("tile_id", "product_type", "month_start").agg(
        count("*").alias("product_count"),
        count_distinct("sensing_time").alias("overpass_count"),
        expr("coalesce(bit_count(bit_or(shiftleft(1L, clear_day))), 0) AS clear_days"),
        avg(when(is_valid_cloud(), col("cloud_cover"))).alias("mean_cloud"),
        coalesce(F.sum(size_or_null("content_length")), lit(0)).alias("known_bytes"),
    )


def find_clear_day_gaps(products: DataFrame, longer_than_days: int = 30) -> DataFrame:
    """Find long gaps between a tile's clear Level-1C days and count the cloudy days in each."""
    days = (
        _level_1c_products_with_day(products)
        .groupBy("tile_id", "day")
        .agg(bool_or(is_clear()).alias("clear"))
    )
    tile_window = Window.partitionBy("tile_id").orderBy("day")
    clear_days = days.withColumn("day_no", row_number().over(tile_window)).where(
        "clear"
    )
    prev_clear_day = lag("day").over(tile_window)
    gaps = clear_days.select(
        "tile_id",
        prev_clear_day.alias("clear_before"),
        col("day").alias("clear_after"),
        datediff("day", prev_clear_day).alias("gap_days"),
        (col("day_no") - lag("day_no").over(tile_window) - 1).alias("cloudy_days"),
    )
    return gaps.where(col("gap_days") > longer_than_days)


def clearest_per_month(products: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` least cloudy products per tile, level and month.

    ``products`` must already be deduplicated.
    """
    usable = products.where(
        f"cloud_cover >= 0 AND cloud_cover < {missions.DEFAULT_MAX_CLOUD}"
    )
    keyed = usable.withColumns(
        {
            "tile": names.s2_field("name", "tile"),
            "month_start": utc_month("sensing_time"),
        }
    )
    group_keys = ["tile", "product_type", "month_start"]
    clearest = top_n_per_group(
        keyed,
        group_keys,
        ["cloud_cover", "sensing_time", "source_pos"],
        top_n,
        "pick_no",
    )
    return clearest.select(*group_keys, "pick_no", "source_pos", "name", "cloud_cover")


def cloud_limit_tradeoff(products: DataFrame) -> DataFrame:
    """Count the Level-1C rows, days and bytes per tile that pass each of ``CLOUD_LIMITS``."""
    passing_limits = (
        when(cdse_cloud_passes("cloud_cover", lit(cc)), cc) for cc in CLOUD_LIMITS
    )
    buckets = (
        _level_1c_products_with_day(products)
        .groupBy("tile_id", "day", coalesce(*passing_limits).alias("lowest_limit"))
        .agg(
            count("*").alias("listings"),
            F.sum(size_or_null("content_length")).alias("bytes"),
        )
    )
    per_limit = buckets.withColumn("max_cc", explode(lit(list(CLOUD_LIMITS))))
    return per_limit.groupBy("tile_id", "max_cc").agg(
        expr("sum(if(lowest_limit <= max_cc, listings, 0)) AS row_count"),
        expr("count(DISTINCT if(lowest_limit <= max_cc, day, NULL)) AS day_count"),
        expr("sum(if(lowest_limit <= max_cc, coalesce(bytes, 0), 0)) AS known_bytes"),
    )


def downsample_series(products: DataFrame, min_days: int = 10) -> DataFrame:
    """Downsample each tile's clear Level-1C days so that they are at least ``min_days`` apart.

    Days are selected greedily from the earliest, keeping the least cloudy product of each.
    """
    clearest = expr("min(struct(cloud_cover, source_pos)).source_pos AS source_pos")
    days = (
        _level_1c_products_with_day(products)
        .where(is_clear())
        .groupBy("tile_id", "day")
        .agg(clearest)
    )
    series = days.groupBy("tile_id").agg(
        sort_array(collect_list(struct("day", "source_pos"))).alias("days")
    )
    downsample_sql = f"""aggregate(days, slice(days, 1, 1), (picks, next) ->
        if(datediff(next.day, element_at(picks, -1).day) >= {min_days},
           picks || array(next), picks))"""
    return series.selectExpr(
        "tile_id", f"posexplode({downsample_sql}) AS (place, pick)"
    ).selectExpr(
        "tile_id", "place + 1 AS pick_no", "pick.day AS sensing_date", "pick.source_pos"
    )


def merge_search_windows(searches: DataFrame) -> DataFrame:
    """Merge overlapping search date ranges per service and AOI."""
    group_keys = ["service", "aoi_id"]
    intervals = (
        searches.where("aoi_id IS NOT NULL AND date_start <= date_end")
        .groupBy(*group_keys, "date_start")
        .agg(F.max("date_end").alias("date_end"), count("*").alias("searches"))
    )
    start_window = Window.partitionBy(*group_keys).orderBy("date_start")
    prev_max_end = F.max("date_end").over(
        start_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    ranges = intervals.withColumn(
        "after_gap", col("date_start") > prev_max_end
    ).withColumn("range_no", count_if("after_gap").over(start_window))
    merged = ranges.groupBy(*group_keys, "range_no").agg(
        F.min("date_start").alias("range_start"),
        F.max("date_end").alias("range_end"),
        F.sum("searches").alias("search_count"),
    )
    return merged.drop("range_no")


def _level_1c_products_with_day(products: DataFrame) -> DataFrame:
    return tiled_products(products, missions.LEVEL_1C).withColumn(
        "day", utc_date("sensing_time")
    )
