"""Summaries, orderings and diagnostics of search results."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    expr,
    floor,
    isnan,
    lit,
    nullif,
    size,
    sort_array,
    struct,
    when,
)

from scenecat import missions
from scenecat.functions import names, predicates
from scenecat.functions.dates import utc_midnight
from scenecat.functions.geometry import WINDOW_COLUMNS
from scenecat.operators import cdse_search, landsat_search, skew
from scenecat.operators.box_join import period, periods
from scenecat.operators.criteria import filter_runnable
from scenecat.operators.ranking import number_rows
from scenecat.session import materialize


def cdse_summary(criteria: DataFrame, results: DataFrame) -> DataFrame:
    """Summarize products and tiles per CDSE search, including searches with no results."""
    return _group_by_search(
        criteria, missions.CDSE, results.select("search_id", "tile")
    ).agg(
        F.max("data_collection").alias("data_collection"),
        count("found").alias("product_count"),
        *_distinct_value_aggs("tile"),
    )


def landsat_summary(criteria: DataFrame, results: DataFrame) -> DataFrame:
    """Summarize scenes, sensors and path/rows per Landsat search, including empty searches."""
    sensor = when(
        names.landsat_well_formed("display_id"), names.landsat_satellite("display_id")
    )
    parsed = results.withColumns(
        {"sensor": sensor, "pathrow": names.landsat_pathrow("display_id")}
    )
    return _group_by_search(criteria, missions.M2M, parsed).agg(
        count("found").alias("scene_count"),
        *_distinct_value_aggs("sensor"),
        *_distinct_value_aggs("pathrow"),
    )


def cdse_funnel(criteria: DataFrame, products: DataFrame) -> DataFrame:
    """Count each search's candidate products before and after the cloud and tile filters.

    Candidates match the search's collection, area and time range. Tile-only searches have global
    extent, so they share one histogram per collection, bucketed by day and cloud cover, and are
    joined only to the products of their requested tiles.
    """
    searches = filter_runnable(criteria, missions.CDSE).withColumns(
        {"by_tile": cdse_search.is_tile_only_search(), "own_tiles": col("tile_list")}
    )
    searches = searches.withColumn("tile_list", expr("if(by_tile, tile_list, NULL)"))
    tile_searches = searches.where("by_tile")
    histogram_searches = tile_searches.groupBy(
        "service", "data_collection", *WINDOW_COLUMNS
    ).agg(
        F.min("date_start").alias("date_start"),
        F.max("date_end").alias("date_end"),
        lit(True).alias("is_census"),
    )
    all_searches = materialize(
        searches.unionByName(histogram_searches, allowMissingColumns=True)
    )
    hits = cdse_search.cdse_hits(all_searches, products, by_cloud=False)

    passes_cloud = predicates.cdse_cloud_passes("cloud_cover", "max_cc")
    stages = {
        "offered": lit(True),
        "after_cloud": passes_cloud,
        "after_tiles": passes_cloud & predicates.tile_passes("name", "own_tiles"),
    }
    bucketed = hits.withColumn("class", when(col("is_census"), _histogram_bucket()))
    counts = materialize(
        bucketed.groupBy("search_id", "by_tile", "class").agg(
            F.min("sensing_time").alias("sensing_time"),
            *(count_if(condition).alias(stage) for stage, condition in stages.items()),
        )
    )
    partials = counts.where("NOT by_tile").select("search_id", *stages)
    tile_counts = counts.where("by_tile").select("search_id", "after_tiles")
    for partial in (
        tile_counts,
        _count_candidates_by_bucket(counts.where("class IS NOT NULL"), tile_searches),
    ):
        partials = partials.unionByName(partial, allowMissingColumns=True)
    return _group_by_search(criteria, missions.CDSE, partials).agg(
        *(coalesce(F.sum(stage), lit(0)).alias(stage) for stage in stages)
    )


def landsat_funnel(criteria: DataFrame, scenes: DataFrame) -> DataFrame:
    """Count each search's candidate scenes before and after the cloud, path/row and tier filters.

    Candidates match the search's datasets, area and date range.
    """
    candidates = landsat_search.landsat_hits(criteria, scenes, by_cloud=False)
    passes_cloud = predicates.landsat_cloud_passes("cloud_cover", "max_cc")
    passes_pathrow = passes_cloud & predicates.pathrow_passes(
        "display_id", "pathrow_list"
    )
    stages = {
        "after_cloud": passes_cloud,
        "after_pathrows": passes_pathrow,
        "after_tiers": passes_pathrow
        & predicates.tier_passes("display_id", "tier_list"),
    }
    distinct_scenes = candidates.groupBy("search_id", "display_id").agg(
        *(bool_or(condition).alias(stage) for stage, condition in stages.items())
    )
    return _group_by_search(criteria, missions.M2M, distinct_scenes).agg(
        count("found").alias("offered"),
        *(count_if(stage).alias(stage) for stage in stages),
    )


def filter_attrition(criteria: DataFrame, products: DataFrame) -> DataFrame:
    """Count rows before and after each Sentinel-2 search's baseline, footprint and orbit filter."""
    evaluated = cdse_search.evaluate_hits(criteria, products).where(
        "scene_key IS NOT NULL"
    )
    counts = evaluated.groupBy("search_id").agg(
        count("*").alias("hits"),
        count_if(col("superseded_by").isNull()).alias("newest"),
        count_if("kept").alias("kept"),
        count_if(col("kept") & col("on_orbit")).alias("returned"),
    )
    filter_orbit = (~predicates.is_unrestricted("ron_list")).alias("filter_orbit")
    filter_flags = criteria.select(
        "search_id", "filter_baseline", "filter_date", filter_orbit
    )
    stages = counts.join(filter_flags, "search_id").selectExpr(
        "search_id",
        """stack(3, 'baseline', filter_baseline, hits, newest,
                    'footprint', filter_date, newest, kept,
                    'orbit', filter_orbit, kept, returned)
           AS (stage, applied, rows_before, rows_after)""",
    )
    return stages.withColumn("rows_removed", col("rows_before") - col("rows_after"))


def cdse_result_order(criteria: DataFrame, products: DataFrame) -> DataFrame:
    """Number each search's results from 0 in listing and download order.

    The last deduplication step applied determines the sort key: name after footprint
    deduplication, scene key after baseline deduplication, and catalog position otherwise.
    """
    results = cdse_search.evaluate_hits(criteria, products).where("kept AND on_orbit")
    sort_key = """CASE WHEN scene_key IS NULL THEN NULL WHEN filter_date THEN name
        WHEN filter_baseline THEN scene_key END AS sort_key"""
    keyed = results.selectExpr("search_id", "source_pos", "name", sort_key)
    # Null out names that equal the sort key to avoid shuffling the same value twice.
    keyed = keyed.withColumn("name", nullif("name", "sort_key"))
    numbered = number_rows(
        materialize(keyed), ["search_id"], ["sort_key", "source_pos"]
    )
    restored = numbered.withColumn("name", coalesce("name", "sort_key"))
    return restored.drop("sort_key", "group_rows")


def capped_hits(
    criteria: DataFrame, products: DataFrame, scenes: DataFrame
) -> DataFrame:
    """Return the hits a client receives without pagination, and the number lost to the cap."""

    def select_with_cap(hits: DataFrame, target_col: str, service: str) -> DataFrame:
        cap = missions.RESULT_CAPS[service]
        return hits.selectExpr(
            "search_id", "source_pos", f"{target_col} AS target", f"{cap} AS cap"
        )

    sentinel = cdse_search.cdse_hits(criteria, products, carry=())
    landsat = landsat_search.landsat_hits(criteria, scenes, carry=())
    hits = select_with_cap(sentinel, "data_collection", missions.CDSE)
    hits = hits.union(select_with_cap(landsat, "dataset", missions.M2M))
    numbered = number_rows(materialize(hits), ["search_id", "target"], ["source_pos"])
    return numbered.where("position < cap").selectExpr(
        "search_id",
        "source_pos",
        "target",
        "int(position + 1) AS hit_no",
        "greatest(group_rows - cap, 0) AS lost_count",
    )


def _histogram_bucket() -> Column:
    """Build a bucket key for products that all date and cloud filters treat identically."""
    return struct(
        "data_collection",
        "sensing_date",
        (col("sensing_time") == utc_midnight("sensing_date")).alias("at_midnight"),
        floor(when(~isnan("cloud_cover"), col("cloud_cover"))).alias("cloud_cover"),
    )


def _count_candidates_by_bucket(histogram: DataFrame, searches: DataFrame) -> DataFrame:
    """Return each histogram bucket's contribution to ``offered`` and ``after_cloud`` per search."""
    buckets = histogram.select("class.*", "sensing_time", "offered")
    filters = searches.select(
        "search_id", "data_collection", "date_start", "date_end", "max_cc"
    )
    pairs = skew.many_to_many_join(
        buckets.withColumn("period", period("sensing_date")),
        filters.withColumn("period", periods("date_start", "date_end")),
        ["data_collection", "period"],
    ).where(predicates.cdse_time_passes("sensing_time", "date_start", "date_end"))
    after_cloud = when(
        predicates.cdse_cloud_passes("cloud_cover", "max_cc"), col("offered")
    )
    return pairs.select("search_id", "offered", after_cloud.alias("after_cloud"))


def _distinct_value_aggs(name: str) -> tuple[Column, Column]:
    """Build aggregates for the count and sorted list of a column's distinct values.

    Collecting the values is safe because the mission's tiling grid bounds their cardinality.
    """
    values = sort_array(collect_set(name))
    return (
        size(values).cast("long").alias(f"{name}_count"),
        concat_ws(",", values).alias(f"{name}s"),
    )


def _group_by_search(criteria: DataFrame, service: str, df: DataFrame) -> GroupedData:
    """Group ``df`` by search, adding a placeholder row for every search of ``service``.

    ``found`` is true for rows from ``df`` and null for placeholders.
    """
    searches = criteria.where(col("service") == service).select(
        "search_id", "data_collection"
    )
    flagged = df.withColumn("found", lit(True))
    return flagged.unionByName(searches, allowMissingColumns=True).groupBy("search_id")
