"""Spatial joins between AOIs, footprints, scene bounding boxes and tiles.

Catalogs repeat the same geometries many times. Each join first reduces both sides to distinct
geometries, so a frequently imaged tile or a popular AOI is tested only once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    expr,
    struct,
    trunc,
    when,
)

from scenecat import missions
from scenecat.functions import geometry, names
from scenecat.functions.dates import utc_date
from scenecat.functions.evaluation import once
from scenecat.functions.geometry import BBOX_COLUMNS, WINDOW_COLUMNS
from scenecat.functions.predicates import is_clear
from scenecat.operators import aoi, catalog
from scenecat.operators.box_join import box_join
from scenecat.operators.bundling import with_bundles
from scenecat.operators.components import box_components
from scenecat.operators.skew import lookup, with_group_stats
from scenecat.session import materialize, repartition_across_cores

# Maximum number of days between a Landsat scene and its paired Sentinel-2 product.
MAX_PAIR_DAYS = 3

# Maximum number of neighbouring footprints packed into one row for a join.
FOOTPRINTS_PER_BUNDLE = 128


def cdse_aoi_join(features: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the row count, tile count and time range per collection and AOI bounding box."""
    footprints = products.groupBy("collection", "tile_id", "footprint").agg(
        count("*").alias("listings"),
        F.min("sensing_time").alias("first_sensing"),
        F.max("sensing_time").alias("last_sensing"),
    )
    areas = materialize(aoi.aoi_windows(features))
    matches = _join_footprints_to_windows(footprints, ["collection", "tile_id"], areas)
    window_stats = matches.groupBy(*WINDOW_COLUMNS, "collection").agg(
        expr(
            "sum(aggregate(met.listings, 0L, (total, rows) -> total + rows)) AS row_count"
        ),
        count_distinct("tile_id").alias("tile_count"),
        F.min(array_min("met.first_sensing")).alias("first_sensing"),
        F.max(array_max("met.last_sensing")).alias("last_sensing"),
    )
    return _join_to_areas(areas, window_stats)


def landsat_aoi_join(features: DataFrame, scenes: DataFrame) -> DataFrame:
    """Count, per path/row, the scenes that intersect and that contain each AOI's bounding box.

    A scene with a single bounding box matches an AOI at most once, so a plain count is enough.
    Only the few scenes listed with multiple bounding boxes need a distinct count.
    """
    date_range_aggs = (
        F.min("first_acquired").alias("first_acquired"),
        F.max("last_acquired").alias("last_acquired"),
    )
    valid_scenes = scenes.where(
        names.landsat_well_formed("display_id") & geometry.has_bbox()
    )
    valid_scenes = valid_scenes.selectExpr(
        "*", "acquired AS first_acquired", "acquired AS last_acquired"
    )
    scene_boxes = valid_scenes.groupBy("display_id", *BBOX_COLUMNS).agg(
        *date_range_aggs
    )
    pathrow_boxes = (
        with_group_stats(scene_boxes, ["display_id"], boxes=count("*"))
        .groupBy(
            names.landsat_pathrow("display_id").alias("pathrow"),
            expr("if(boxes > 1, display_id, NULL) AS moved_scene"),
            *BBOX_COLUMNS,
        )
        .agg(count("*").alias("scenes"), *date_range_aggs)
    )
    areas = materialize(aoi.aoi_windows(features))
    contains_aoi = geometry.bbox_contains(BBOX_COLUMNS, WINDOW_COLUMNS)
    matches = (
        box_join(
            repartition_across_cores(pathrow_boxes, *BBOX_COLUMNS),
            _distinct_windows(areas),
        )
        .groupBy(*WINDOW_COLUMNS, "pathrow", "moved_scene")
        .agg(
            F.sum("scenes").alias("matching"),
            F.sum(when(contains_aoi, col("scenes")).otherwise(0)).alias("covering"),
            *date_range_aggs,
        )
    )
    window_stats = matches.groupBy(*WINDOW_COLUMNS, "pathrow").agg(
        expr("sum(if(moved_scene IS NULL, matching, 1)) AS scene_count"),
        expr(
            "sum(if(moved_scene IS NULL, covering, least(covering, 1))) AS covering_count"
        ),
        *date_range_aggs,
    )
    return _join_to_areas(areas, window_stats)


def observation_calendar(
    features: DataFrame, products: DataFrame, scenes: DataFrame
) -> DataFrame:
    """Count clear days per AOI and month for Sentinel-2, for Landsat and for both combined."""
    areas = materialize(aoi.aoi_windows(features))
    s2_observations = _clear_level_1c(products).select("footprint", "day").distinct()
    s2 = _join_footprints_to_windows(s2_observations, [], areas).selectExpr(
        *WINDOW_COLUMNS, "explode(array_distinct(met.day)) AS day", "true AS is_s2"
    )
    landsat = box_join(scenes.where(is_clear()), _distinct_windows(areas))
    observations = s2.union(landsat.selectExpr(*WINDOW_COLUMNS, "acquired", "false"))

    def count_days_sql(condition: str) -> str:
        """Build SQL that counts a month's distinct days with a bitmask, avoiding a shuffle."""
        return f"bit_count(bit_or(if({condition}, shiftleft(1L, dayofmonth(day)), 0L)))"

    monthly_counts = observations.groupBy(
        *WINDOW_COLUMNS, trunc("day", "month").alias("month_start")
    ).agg(
        expr(count_days_sql("is_s2")).alias("s2_days"),
        expr(count_days_sql("NOT is_s2")).alias("landsat_days"),
        expr(count_days_sql("true")).alias("any_days"),
    )
    return _join_to_areas(areas, monthly_counts)


def cross_sensor_pairs(scenes: DataFrame, products: DataFrame) -> DataFrame:
    """Pair each clear Landsat scene with the overlapping clear Level-1C product nearest in time."""
    observations = (
        _clear_level_1c(products)
        .groupBy("footprint", "day")
        .agg(
            count("*").alias("listings"),
            F.min(struct("cloud_cover", "source_pos")).alias("best"),
        )
    )
    observations = catalog.with_footprint_box(
        repartition_across_cores(observations, "day", "footprint")
    ).drop("footprint")
    join_keys = [*WINDOW_COLUMNS, "acquired"]
    clear_scenes = scenes.where(is_clear() & geometry.has_bbox())
    clear_scenes = clear_scenes.select(
        "source_pos", "display_id", *BBOX_COLUMNS, "acquired"
    ).toDF("landsat_pos", "display_id", *join_keys)
    windows = (
        clear_scenes.select(*join_keys)
        .distinct()
        .selectExpr(
            "*",
            f"acquired - {MAX_PAIR_DAYS} AS date_start",
            f"acquired + {MAX_PAIR_DAYS} AS date_end",
        )
    )
    offset = datediff("day", "acquired")
    best_matches = (
        box_join(observations, windows, day="day")
        .groupBy(*join_keys)
        .agg(
            F.sum("listings").alias("candidates"),
            F.min(struct(F.abs(offset), "best", offset.alias("day_offset"))).alias(
                "partner"
            ),
        )
    )
    return lookup(clear_scenes, best_matches, join_keys, "left").selectExpr(
        "landsat_pos",
        "display_id",
        "coalesce(candidates, 0) AS candidate_count",
        "partner.best.source_pos AS s2_pos",
        "partner.day_offset",
    )


def tile_extents(products: DataFrame) -> DataFrame:
    """Return each ``tile_id`` with the bounds of its parseable footprints as ``WINDOW_COLUMNS``."""
    footprints = (
        products.where("tile_id IS NOT NULL").select("tile_id", "footprint").distinct()
    )
    boxes = catalog.with_footprint_box(
        repartition_across_cores(footprints, "footprint")
    ).where(geometry.has_bbox())
    return (
        boxes.groupBy("tile_id")
        .agg(*geometry.bbox_aggregates())
        .toDF("tile_id", *WINDOW_COLUMNS)
    )


def tile_pathrow_crosswalk(products: DataFrame, scenes: DataFrame) -> DataFrame:
    """Pair overlapping Sentinel-2 tiles and Landsat path/rows, with each one's overlap fraction."""
    pathrows = (
        scenes.where(geometry.has_bbox() & names.landsat_well_formed("display_id"))
        .groupBy(names.landsat_pathrow("display_id").alias("pathrow"))
        .agg(*geometry.bbox_aggregates())
    )
    pairs = box_join(pathrows, materialize(tile_extents(products))).selectExpr(
        "*",
        "least(xmax, east) - greatest(xmin, west) AS width",
        "least(ymax, north) - greatest(ymin, south) AS height",
    )
    return pairs.where("width > 0 AND height > 0").selectExpr(
        "tile_id",
        "pathrow",
        "width * height / ((east - west) * (north - south)) AS tile_share",
        "width * height / ((xmax - xmin) * (ymax - ymin)) AS pathrow_share",
    )


def aoi_overlap_clusters(features: DataFrame) -> DataFrame:
    """Label each AOI with the ID, size and bounds of its cluster.

    A cluster is a connected component of AOIs with overlapping bounding boxes.
    """
    boxes = aoi.aoi_windows(features).toDF("aoi_id", *BBOX_COLUMNS)
    members = materialize(box_components(boxes))
    clusters = members.groupBy("component").agg(
        F.min("aoi_id").alias("cluster_id"),
        count("*").alias("cluster_size"),
        *geometry.bbox_aggregates(),
    )
    return lookup(members.select("aoi_id", "component"), clusters, ["component"]).drop(
        "component"
    )


def clear_mosaics(products: DataFrame) -> DataFrame:
    """Assign each clear Sentinel-2 row to a mosaic: a connected component within its overpass."""
    overpass_keys = ["product_type", "sensing_time"]
    clear_products = catalog.with_footprint_box(
        catalog.s2_products(products).where(is_clear())
    )
    clear_products = clear_products.where(geometry.has_bbox()).select(
        "source_pos", "tile_id", *overpass_keys, *BBOX_COLUMNS
    )
    mosaics = with_group_stats(
        materialize(
            box_components(clear_products, overpass_keys).select(
                "source_pos", "tile_id", "component"
            )
        ),
        ["component"],
        mosaic_id=F.min("source_pos"),
        row_count=count("*"),
        tile_count=count_distinct("tile_id"),
    )
    return mosaics.drop("component", "tile_id")


def _clear_level_1c(products: DataFrame) -> DataFrame:
    clear_products = products.where(
        (col("product_type") == missions.LEVEL_1C) & is_clear()
    )
    return clear_products.withColumn("day", utc_date("sensing_time"))


def _distinct_windows(areas: DataFrame) -> DataFrame:
    return areas.select(*WINDOW_COLUMNS).distinct()


def _join_footprints_to_windows(
    footprints: DataFrame, keys: Sequence[str], areas: DataFrame
) -> DataFrame:
    """Join footprints to the AOI windows they intersect.

    Returns the window columns, ``keys`` and ``met``, an array of structs holding the remaining
    columns of the intersecting footprints.

    Neighbouring footprints with equal keys are bundled, and only bundles are joined. A window
    matches a whole bundle if it contains the bundle's bounding box or intersects the inner box
    (``core``) of every footprint. Otherwise the bundle's array is filtered in place, which avoids
    a row per footprint-window pair. The exact intersection test is needed only when a window
    intersects a footprint's bounding box but not its inner box.
    """
    value_cols = [
        name for name in footprints.columns if name not in (*keys, "footprint")
    ]
    shapes = repartition_across_cores(footprints, "footprint").select(
        "*", geometry.parse_shape_columns("footprint")
    )
    shapes = shapes.where(geometry.has_bbox()).selectExpr(
        f"struct({', '.join([*keys, 'floor(xmin)', 'floor(ymin)'])}) AS place",
        *BBOX_COLUMNS,
        f"struct({', '.join(value_cols)}) AS value",
        f"{geometry.ring_segments_sql('polygons')} AS rings",
    )
    bundled = repartition_across_cores(
        with_bundles(shapes, ["place"], FOOTPRINTS_PER_BUNDLE), "place", "bundle"
    )
    with_inner_box = bundled.withColumn(
        "core", once(expr(geometry.inner_box_sql("rings")))
    )
    inner_bound_aggs = (
        f"{'max' if 'min' in bound else 'min'}(core.{bound}) AS {bound}"
        for bound in BBOX_COLUMNS
    )
    bundles = with_inner_box.groupBy("place", "bundle").agg(
        collect_list(struct("value", "rings", "core", *BBOX_COLUMNS)).alias("members"),
        expr(
            f"if(every(core IS NOT NULL), struct({', '.join(inner_bound_aggs)}), NULL) AS cores"
        ),
        *geometry.bbox_aggregates(),
    )

    def intersects_sql(box: str) -> str:
        return f"""({box}.xmin <= east AND west <= {box}.xmax
            AND {box}.ymin <= north AND south <= {box}.ymax) IS TRUE"""

    exact_test_sql = geometry.segments_intersect_bbox_sql("m.rings")
    filtered_members = expr(
        f"filter(members, m -> {intersects_sql('m')} AND ({intersects_sql('m.core')} OR {exact_test_sql}))"
    )
    intersects_all = geometry.bbox_contains(WINDOW_COLUMNS, BBOX_COLUMNS) | expr(
        intersects_sql("cores")
    )
    matched_members = when(intersects_all, col("members")).otherwise(filtered_members)
    pairs = box_join(bundles, _distinct_windows(areas)).withColumn(
        "met", once(matched_members["value"])
    )
    return pairs.where("size(met) > 0").select(
        *WINDOW_COLUMNS, *(f"place.{key}" for key in keys), "met"
    )


def _join_to_areas(areas: DataFrame, window_stats: DataFrame) -> DataFrame:
    return lookup(areas, window_stats, WINDOW_COLUMNS).drop(*WINDOW_COLUMNS)
