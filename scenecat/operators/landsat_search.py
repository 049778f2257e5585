"""Run any number of Landsat searches in a single pass over the catalog."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_position,
    col,
    collect_set,
    count,
    explode,
    lit,
    max_by,
    struct,
    transform,
    when,
)

from scenecat import missions
from scenecat.functions import names, predicates
from scenecat.operators.box_join import box_join
from scenecat.operators.criteria import select_search_columns, filter_runnable
from scenecat.operators.layouts import prune_catalog
from scenecat.operators.ranking import number_rows


def with_datasets(searches: DataFrame) -> DataFrame:
    """Explode each search into one row per ``dataset`` selected by its sensors (default: all).

    Landsat 8 and 9 share a dataset, so a search for either matches both.
    """
    default_sensors = when(
        predicates.is_unrestricted("sat_list"), lit(list(missions.SENSORS))
    )
    datasets = transform(
        default_sensors.otherwise(col("sat_list")), names.sensor_dataset
    )
    return searches.withColumn(
        "dataset", explode(array_distinct(array_compact(datasets)))
    )


def landsat_hits(
    criteria: DataFrame,
    scenes: DataFrame,
    by_cloud: bool = True,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Join each search to the catalog rows that match its predicates, keeping all columns.

    If ``by_cloud`` is false, any cloud cover matches, including unknown values. If ``carry`` is
    given, the search columns are pruned to those, the search id and the predicate columns.
    """
    searches = select_search_columns(
        with_datasets(filter_runnable(criteria, missions.M2M)), ["dataset"], carry
    )
    scan_bounds = searches.agg(
        collect_set("dataset").alias("datasets"),
        F.min("date_start").alias("date_start"),
        F.max("date_end").alias("date_end"),
        F.max("max_cc").alias("max_cc"),
    ).first()
    # Drop rows that no search can match using literals, which are pushed down and prune files.
    candidates = prune_catalog(scenes, searches, "dataset").where(
        col("dataset").isin(sorted(scan_bounds.datasets))
        & predicates.landsat_date_passes(
            "acquired", lit(scan_bounds.date_start), lit(scan_bounds.date_end)
        )
    )
    pairs = box_join(candidates, searches, ["dataset"], day="acquired")
    if by_cloud:
        for cloud_limit in (lit(scan_bounds.max_cc), "max_cc"):
            pairs = pairs.where(
                predicates.landsat_cloud_passes("cloud_cover", cloud_limit)
            )
    return pairs.where(
        predicates.landsat_date_passes("acquired", "date_start", "date_end")
    )


def landsat_results(criteria: DataFrame, scenes: DataFrame) -> DataFrame:
    """Return the scenes that match each search, deduplicated with ``deduplicate_hits``."""
    return deduplicate_hits(landsat_hits(criteria, scenes, carry=()))


def deduplicate_hits(hits: DataFrame) -> DataFrame:
    """Return one row per search and ``display_id``, keeping the values of the last hit.

    ``first_hit`` is the sort key that puts a search's rows in listing order.
    """
    sort_key = struct(
        dataset_order("dataset").alias("dataset_no"), "source_pos", "entity_id"
    )
    return (
        hits.groupBy("search_id", "display_id")
        .agg(F.min(sort_key).alias("first_hit"), F.max(sort_key).alias("last_hit"))
        .select(
            "search_id",
            "display_id",
            "last_hit.entity_id",
            "last_hit.source_pos",
            "first_hit",
        )
    )


def with_positions(results: DataFrame) -> DataFrame:
    """Add a zero-based ``position`` within each search, ordered by ``first_hit``."""
    return number_rows(results, ["search_id"], ["first_hit"]).drop(
        "first_hit", "group_rows"
    )


def get_latest_listings(scenes: DataFrame) -> DataFrame:
    """Return the latest row per ``display_id``, with its ``first_pos`` and ``listings`` count."""
    value_columns = [name for name in scenes.columns if name != "display_id"]
    return (
        scenes.groupBy("display_id")
        .agg(
            max_by(struct(*value_columns), "source_pos").alias("last"),
            F.min("source_pos").alias("first_pos"),
            count("*").alias("listings"),
        )
        .select("display_id", "last.*", "first_pos", "listings")
    )


def deduplicate_scenes(scenes: DataFrame) -> DataFrame:
    """Deduplicate the catalog to each scene's last listing, numbered in order of first listing."""
    columns = ("display_id", "entity_id", "dataset", "acquired", "cloud_cover")
    numbered = number_rows(
        get_latest_listings(scenes.select("source_pos", *columns)), [], ["first_pos"]
    )
    return numbered.selectExpr(
        *columns, "first_pos", "source_pos AS last_pos", "listings", "position"
    )


def dataset_order(dataset_col: str) -> Column:
    """Return a dataset's sort position within a search's results."""
    return array_position(lit(list(missions.DATASETS)), col(dataset_col))
