"""Compute footprint overlap with other footprints, AOI geometries and bounding boxes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    inline,
    least,
    struct,
    when,
)

from scenecat.functions import geometry, names
from scenecat.functions.evaluation import once
from scenecat.functions.geometry import BBOX_COLUMNS, MIN_AREA, WINDOW_COLUMNS
from scenecat.operators import aoi, skew
from scenecat.operators.box_join import box_join
from scenecat.operators.dissolve import covered_areas
from scenecat.session import materialize, repartition_across_cores

# Shares below this threshold are floating-point noise and are reported as 0.
MIN_SHARE = 1e-6

# AOIs with a smaller area than this get a null coverage share.
MIN_OUTLINE_AREA = 1e-12


def overlap_pairs(versions: DataFrame) -> DataFrame:
    """Return the intersection area divided by the smaller area for each pair of scene versions.

    The output is quadratic in the number of versions per scene; deduplication does not use it.
    Skewed scenes are spread across tasks, and the intersection is skipped for identical shapes and
    disjoint bounding boxes.
    """
    with_counts = skew.with_group_stats(versions, ["scene_key"], versions=count("*"))
    multi_version = repartition_across_cores(
        with_counts.where("versions > 1"), "source_pos"
    )
    shapes = multi_version.withColumn(
        "shape", once(geometry.measure_geometry("footprint"))
    )
    bbox = struct(*(f"shape.{bound}" for bound in BBOX_COLUMNS))
    shapes = shapes.select("scene_key", "source_pos", "shape.area", "shape.edges", bbox)
    shapes = materialize(shapes.where(col("area") >= MIN_AREA))
    left, right = (
        shapes.toDF("scene_key", f"pos_{s}", f"area_{s}", f"edges_{s}", s) for s in "ab"
    )
    is_disjoint = expr(
        "a.xmax <= b.xmin OR b.xmax <= a.xmin OR a.ymax <= b.ymin OR b.ymax <= a.ymin"
    )
    ratio = geometry.intersection_area("edges_a", "edges_b") / least("area_a", "area_b")
    overlap = (
        when(is_disjoint, 0.0).when(expr("edges_a = edges_b"), 1.0).otherwise(ratio)
    )
    pairs = skew.many_to_many_join(left, right, ["scene_key"]).where("pos_a < pos_b")
    return pairs.withColumn("overlap", once(overlap)).select(
        "pos_a", "pos_b", "scene_key", "area_a", "area_b", _clamp_share("overlap")
    )


def find_baseline_coverage_loss(
    versions: DataFrame, min_lost_share: float = 0.05
) -> DataFrame:
    """Return scenes that lose more than ``min_lost_share`` of their area to the baseline rule."""
    scenes = versions.groupBy("scene_key").agg(
        F.min("baseline").alias("oldest"),
        F.max(struct("baseline", "source_pos", "footprint")).alias("kept"),
        expr("min(coalesce(footprint, '')) < max(footprint) AS footprints_differ"),
    )
    candidates = scenes.where("oldest < kept.baseline AND footprints_differ")
    latest = repartition_across_cores(candidates, "kept.source_pos").select(
        "scene_key",
        col("kept.source_pos").alias("kept_pos"),
        geometry.geojson_area("kept.footprint").alias("kept_area"),
    )
    latest = materialize(latest)
    candidate_versions = skew.lookup(
        versions, latest.select("scene_key"), ["scene_key"], "left_semi"
    )
    losses = latest.join(
        covered_areas(candidate_versions, ["scene_key"]), "scene_key"
    ).selectExpr(
        "scene_key",
        "kept_pos",
        "union_area",
        "try_divide(union_area - coalesce(kept_area, 0), union_area) AS lost_share",
    )
    return losses.where(
        (col("union_area") >= MIN_AREA) & (col("lost_share") > min_lost_share)
    )


def orbit_coverage(versions: DataFrame) -> DataFrame:
    """Return the mean footprint area per tile and relative orbit.

    ``mean_share`` is that mean divided by the tile's largest footprint area.
    """
    orbit_columns = {field: names.s2_field("name", field) for field in ("tile", "ron")}
    footprints = (
        versions.withColumns(orbit_columns)
        .select(*orbit_columns, "scene_key", "footprint")
        .distinct()
    )
    orbit_stats = (
        repartition_across_cores(footprints, "footprint", "scene_key")
        .groupBy(*orbit_columns, "scene_key")
        .agg(F.max(geometry.geojson_area("footprint")).alias("area"))
        .where(col("area") >= MIN_AREA)
        .groupBy(*orbit_columns)
        .agg(
            count("*").alias("scene_count"),
            avg("area").alias("mean_area"),
            F.max("area").alias("largest"),
        )
    )
    max_tile_area = F.max("largest").over(Window.partitionBy("tile"))
    return orbit_stats.withColumn("mean_share", col("mean_area") / max_tile_area).drop(
        "largest"
    )


def outline_coverage(results: DataFrame, features: DataFrame) -> DataFrame:
    """Return the fraction of the AOI's feature area that each search result covers.

    ``results`` must include ``aoi_id`` and ``footprint``. Coverage is computed once per distinct
    pair of these, identified by ``view_no``.
    """
    results = materialize(
        results.select("search_id", "source_pos", "aoi_id", "footprint")
    )
    aoi_features = skew.lookup(
        features, results.select("aoi_id").distinct(), ["aoi_id"], "left_semi"
    )
    outlines = aoi.aoi_outlines(aoi_features).select(
        "aoi_id",
        *(col(bound).alias(side) for bound, side in zip(BBOX_COLUMNS, WINDOW_COLUMNS)),
        geometry.area("polygons").alias("feature_area"),
        geometry.edges("polygons").alias("feature_edges"),
    )
    outlines = materialize(outlines)
    footprints = results.groupBy("aoi_id", "footprint").agg(
        F.min("source_pos").alias("view_no")
    )
    intersections = _compute_intersection_areas(footprints, outlines)
    aoi_areas = outlines.groupBy("aoi_id").agg(F.sum("feature_area").alias("total"))
    shares = skew.lookup(
        footprints.join(intersections, ["aoi_id", "view_no"], "left"),
        aoi_areas,
        ["aoi_id"],
    )
    shares = shares.selectExpr(
        "aoi_id",
        "footprint",
        f"if(total >= {MIN_OUTLINE_AREA}, coalesce(shared, 0) / total, NULL) AS covered_share",
    )
    return skew.lookup(results, shares, ["aoi_id", "footprint"]).select(
        "search_id", "source_pos", _clamp_share("covered_share")
    )


def daily_coverage(results: DataFrame, criteria: DataFrame) -> DataFrame:
    """Return the fraction of each search's bounding box covered by the union of each day's results.

    ``results`` must include ``sensing_date`` and ``footprint``.
    """
    day_keys = ["search_id", "sensing_date"]
    with_bounds = skew.lookup(
        results, criteria.select("search_id", *WINDOW_COLUMNS), ["search_id"]
    )
    with_bounds = materialize(
        with_bounds.select(*day_keys, *WINDOW_COLUMNS, "footprint")
    )
    daily_counts = with_bounds.groupBy(*day_keys, *WINDOW_COLUMNS).agg(
        count("*").alias("product_count")
    )
    share = expr("try_divide(coalesce(union_area, 0), (east - west) * (north - south))")
    shares = daily_counts.join(
        covered_areas(with_bounds, day_keys), day_keys, "left"
    ).withColumn("covered_share", share)
    return shares.select(*day_keys, "product_count", _clamp_share("covered_share"))


def _compute_intersection_areas(
    footprints: DataFrame, outlines: DataFrame
) -> DataFrame:
    """Compute each footprint's intersection area with its AOI's features by summing over edge pairs.

    If an edge spans a feature's width entirely above or below it, the feature can be replaced by a
    rectangle of the same area and width. That needs two edges instead of potentially thousands.
    """
    shapes = repartition_across_cores(footprints, "aoi_id", "view_no").select(
        "aoi_id", "view_no", inline(array(geometry.measure_geometry("footprint")))
    )
    top_sql = "(south + try_divide(feature_area, east - west))"
    with_rectangles = outlines.withColumn(
        "rectangle", geometry.bbox_edges(("west", "south", "east", top_sql))
    )
    can_use_rectangle = """e.x0 <= west AND e.x1 >= east
        AND (least(e.y0, e.y1) >= north OR greatest(e.y0, e.y1) <= south)"""
    return (
        box_join(shapes, with_rectangles, ["aoi_id"])
        .selectExpr("*", "explode(edges) AS e")
        .where("e.x0 < east AND e.x1 > west")
        .selectExpr(
            "*", f"explode(if({can_use_rectangle}, rectangle, feature_edges)) AS f"
        )
        .where("e.x0 < f.x1 AND f.x0 < e.x1")
        .groupBy("aoi_id", "view_no")
        .agg(F.sum(geometry.intersection_term("e", "f")).alias("shared"))
    )


def _clamp_share(col_name: str) -> Column:
    share = col(col_name)
    return (
        when(share < MIN_SHARE, 0.0)
        .when(share > 1, 1.0)
        .otherwise(share)
        .alias(col_name)
    )
