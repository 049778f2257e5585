"""Turn rows of the ``searches`` table into complete criteria: defaults, a window and a verdict."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from scenecat import missions
from scenecat.functions.geometry import BBOX_COLUMNS, WINDOW_COLUMNS
from scenecat.operators.aoi import aoi_bounds
from scenecat.operators.skew import lookup
from scenecat.session import materialize


def resolve_searches(searches: DataFrame, features: DataFrame) -> DataFrame:
    """The searches with defaults filled in, their AOI's box as ``WINDOW``, and ``reject_reason``.

    A search that cannot run keeps its row, so that reports can list it. The result is
    materialized, because every search operator reads it several times.
    """
    wanted = lookup(
        features, searches.select("aoi_id").distinct(), ["aoi_id"], "left_semi"
    )
    boxes = aoi_bounds(wanted).select("aoi_id", "status", *BBOX_COLUMNS)
    is_cdse = col("service") == missions.CDSE
    worldwide = col("aoi_id").isNull()
    collection = coalesce("data_collection", lit(missions.LEVEL_1C))
    searchable = (*missions.SEARCHABLE_PRODUCT_TYPES, *missions.SEARCHABLE_COLLECTIONS)
    has_tiles = ~collection.isin(*missions.SEARCHABLE_COLLECTIONS)
    reject_reason = (
        when(~col("service").isin(missions.CDSE, missions.M2M), "unknown_service")
        .when(is_cdse & ~collection.isin(*searchable), "unsupported_collection")
        .when(~worldwide & col("status").isNull(), "unknown_aoi")
        .when(col("status") == "empty", "empty_aoi")
        .when(col("status") == "unsupported_crs", "unsupported_crs")
    )
    window = {
        side: when(worldwide, edge).otherwise(col(bound))
        for side, edge, bound in zip(WINDOW_COLUMNS, missions.WORLD_BBOX, BBOX_COLUMNS)
    }
    criteria = lookup(searches, boxes, ["aoi_id"], "left").withColumns(
        {
            "max_cc": coalesce("max_cc", lit(missions.DEFAULT_MAX_CLOUD)),
            "data_collection": when(is_cdse, collection),
            "tile_list": when(has_tiles, col("tile_list")),
            "filter_baseline": coalesce("filter_baseline", lit(True)),
            "filter_date": coalesce("filter_date", lit(True)),
            "reject_reason": reject_reason,
            **window,
        }
    )
    return materialize(criteria.drop("status", *BBOX_COLUMNS))


def filter_accepted(criteria: DataFrame, service: str) -> DataFrame:
    """The searches of one service that are not rejected."""
    return criteria.where((col("service") == service) & col("reject_reason").isNull())


def filter_runnable(criteria: DataFrame, service: str) -> DataFrame:
    """The searches of one service that can find something in a catalog."""
    return filter_accepted(criteria, service).where("date_start <= date_end")


def select_search_columns(
    searches: DataFrame, tested: Sequence[str], carry: Sequence[str] | None
) -> DataFrame:
    """The searches with id, window, dates, cloud limit and the columns ``tested`` and ``carry``.

    A join sizes the searches by all their columns, and shuffles the whole catalog if they are too
    large to broadcast. Columns that nobody reads must not cause that. If ``carry`` is None, all
    columns stay.
    """
    if carry is None:
        return searches
    needed = {
        "search_id",
        *WINDOW_COLUMNS,
        "date_start",
        "date_end",
        "max_cc",
        *tested,
        *carry,
    }
    return searches.select([name for name in searches.columns if name in needed])


def rejected_searches(criteria: DataFrame) -> DataFrame:
    """The searches that cannot run, each with a ``reason``."""
    return criteria.where("reject_reason IS NOT NULL").selectExpr(
        "search_id", "service", "aoi_id", "data_collection", "reject_reason AS reason"
    )
