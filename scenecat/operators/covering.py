"""For each footprint, find the first higher-ranked one in its group that covers it.

A footprint is covered when another overlaps at least ``min_overlap`` of its area. Footprints are
ranked by area (descending), ``name`` and ``source_pos``. Both public functions return the same
result: they add ``covered_by``, the ``source_pos`` of the first covering footprint. Rows with a
null, unparseable or zero-area footprint are never covered and never cover other rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    nullif,
    sort_array,
    struct,
)

from scenecat.functions import geometry
from scenecat.functions.evaluation import apply_deferred_filter, once
from scenecat.functions.geometry import BBOX_COLUMNS, MIN_AREA, WINDOW_COLUMNS
from scenecat.operators import skew
from scenecat.operators.box_join import box_join
from scenecat.operators.ranking import number_rows
from scenecat.session import materialize, repartition_across_cores

# Each iteration over a skewed group multiplies the number of candidates checked by this factor.
_BATCH_GROWTH_FACTOR = 8

_INTERSECTION_AREA_SQL = geometry.intersection_area_sql("rival.edges", "shape.edges")


def find_covers_by_window(
    df: DataFrame, keys: Sequence[str], footprint_col: str, min_overlap: float
) -> DataFrame:
    """Add ``covered_by`` by scanning each group in rank order. Only suitable for small groups."""
    candidates = sort_array(collect_list("shape").over(Window.partitionBy(*keys)))
    first_cover = expr(
        f"""aggregate(rivals, bigint(NULL), (found, rival) -> coalesce(found,
        if(rival.rank < shape.rank AND {_covers_sql(min_overlap)}, rival.rank.source_pos, NULL)))"""
    )
    with_candidates = _with_shape(df, footprint_col).withColumn("rivals", candidates)
    return with_candidates.select(*df.columns, first_cover.alias("covered_by"))


def find_covers_by_join(
    df: DataFrame, keys: Sequence[str], footprint_col: str, min_overlap: float
) -> DataFrame:
    """Add ``covered_by`` for groups of any size without comparing all pairs. ``df`` is read twice.

    Identical footprints are deduplicated to their highest-ranked row. Similar footprints are
    clustered, so one comparison with a cluster's representative can prune the whole cluster. The
    members of the remaining clusters are checked in rank order until a cover is found.
    """
    dedup_keys = [*keys, footprint_col]
    deduplicated = df.groupBy(*dedup_keys).agg(
        F.min(struct("name", "source_pos")).alias("first")
    )
    deduplicated = repartition_across_cores(
        deduplicated.select(*dedup_keys, "first.*"), "source_pos", *keys
    )
    shapes = materialize(
        _with_shape(deduplicated, footprint_col).where("shape IS NOT NULL")
    )

    members = materialize(_cluster_shapes(shapes, keys))
    candidate_clusters = _find_candidate_clusters(shapes, members, keys, min_overlap)
    covers = _find_first_covers(shapes, members, candidate_clusters, keys, min_overlap)
    best_matches = shapes.join(covers, [*keys, "source_pos"], "left").select(
        *dedup_keys, coalesce("best.source_pos", "source_pos").alias("_winner")
    )
    return skew.lookup(df, best_matches, dedup_keys, "left").select(
        *df.columns, nullif("_winner", "source_pos").alias("covered_by")
    )


def _with_shape(df: DataFrame, footprint_col: str) -> DataFrame:
    """Add a ``shape`` struct that sorts by rank and is null for footprints without area.

    Areas are rounded to a precision far below ``MIN_AREA`` for ranking, so that the same polygon
    gets the same area regardless of winding order.
    """
    shape = expr(
        f"""if(_m.area >= {MIN_AREA}, struct(
        struct(-rint(_m.area * pow(2, 36)) AS smallness, name, source_pos) AS rank, _m.*), NULL)"""
    )
    with_metrics = df.withColumn("_m", once(geometry.measure_geometry(footprint_col)))
    return with_metrics.select(*df.columns, shape.alias("shape"))


def _covers_sql(min_overlap: float) -> str:
    """Build the SQL predicate that tests whether ``rival`` covers ``shape``.

    The bounding box and equality checks short-circuit the exact intersection for most pairs.
    """
    bbox_overlap = """greatest(least(rival.xmax, shape.xmax) - greatest(rival.xmin, shape.xmin), 0)
        * (least(rival.ymax, shape.ymax) - greatest(rival.ymin, shape.ymin))"""
    return f"""{bbox_overlap} / shape.area >= {min_overlap}D - 1e-9
        AND (rival.edges = shape.edges OR {_INTERSECTION_AREA_SQL} / shape.area >= {min_overlap}D)"""


def _cluster_shapes(shapes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cluster shapes by size and centre, and number them by rank in each cluster (``family``)."""

    def centre_bucket_sql(axis: str) -> str:
        coord_sum = (
            f"aggregate(shape.edges, 0D, (total, e) -> total + e.{axis}0 + e.{axis}1)"
        )
        return f"floor(2 * {coord_sum} / size(shape.edges) / pow(2, size_class / 4))"

    with_size_class = shapes.selectExpr(
        *keys, "shape", "floor(2 * log2(shape.area)) AS size_class"
    )
    cluster_id = expr(
        f"xxhash64(size_class, {centre_bucket_sql('x')}, {centre_bucket_sql('y')})"
    )
    return number_rows(
        with_size_class.withColumn("family", cluster_id),
        [*keys, "family"],
        ["shape.rank"],
    )


def _find_candidate_clusters(
    shapes: DataFrame, members: DataFrame, keys: Sequence[str], min_overlap: float
) -> DataFrame:
    """Pair each shape with the clusters that may contain a cover; ``best`` starts as its own rank.

    A cluster's representative is its highest-ranked member. Any member's overlap with a shape is
    bounded by the representative's overlap plus ``overhang``, the largest area that any member has
    outside the representative.
    """
    cluster_keys = [*keys, "family"]
    bbox_columns = [f"shape.{bound}" for bound in BBOX_COLUMNS]
    representatives = members.where("position = 0").selectExpr(
        *cluster_keys, "shape AS rival"
    )
    with_representative = skew.lookup(members, representatives, cluster_keys)
    extents = (
        repartition_across_cores(with_representative, *cluster_keys, "position")
        .groupBy(*cluster_keys)
        .agg(
            expr(f"max(shape.area - {_INTERSECTION_AREA_SQL})"),
            *geometry.bbox_aggregates(bbox_columns),
        )
    )
    clusters = materialize(
        extents.toDF(*cluster_keys, "overhang", *WINDOW_COLUMNS).join(
            representatives, cluster_keys
        )
    )
    bbox_matches = box_join(shapes.select("*", *bbox_columns), clusters, keys).where(
        "rival.rank < shape.rank"
    )
    may_cover = expr(
        f"({_INTERSECTION_AREA_SQL} + overhang) / shape.area >= {min_overlap}D - 1e-9"
    )
    return apply_deferred_filter(bbox_matches, may_cover).selectExpr(
        *cluster_keys, "source_pos", "shape.rank AS best"
    )


def _find_first_covers(
    shapes: DataFrame,
    members: DataFrame,
    pending_pairs: DataFrame,
    keys: Sequence[str],
    min_overlap: float,
) -> DataFrame:
    """Return ``best`` for each pending shape: the rank of its first cover, or its own if uncovered.

    Cluster members are checked in geometrically growing batches. A (shape, cluster) pair is done
    once the cluster's remaining members cannot outrank the best cover found in any cluster.
    """
    row_keys = [*keys, "source_pos"]
    cluster_keys = [*keys, "family"]
    best_rank = expr(
        f"if(rival.rank < best AND {_covers_sql(min_overlap)}, rival.rank, best)"
    )
    results = pending_pairs = materialize(pending_pairs)
    start, stop = 0, 1
    while not pending_pairs.isEmpty():
        batch = members.where(col("position").between(start, stop - 1))
        candidates = batch.selectExpr(*cluster_keys, "group_rows", "shape AS rival")
        pending_shapes = repartition_across_cores(pending_pairs, *row_keys).join(
            shapes, row_keys
        )
        comparisons = skew.many_to_many_join(
            pending_shapes, candidates, cluster_keys
        ).select(
            *row_keys,
            "family",
            "group_rows",
            "rival.rank",
            once(best_rank).alias("best"),
        )
        batch_results = comparisons.groupBy(*row_keys, "family", "group_rows").agg(
            F.max("rank").alias("last"), F.min("best").alias("best")
        )
        batch_results = materialize(
            batch_results.withColumn(
                "best", F.min("best").over(Window.partitionBy(*row_keys))
            )
        )
        results = results.union(batch_results.select(pending_pairs.columns))
        pending_pairs = batch_results.where(
            f"last < best AND group_rows > {stop}"
        ).select(pending_pairs.columns)
        start, stop = stop, stop * _BATCH_GROWTH_FACTOR
    return results.groupBy(*row_keys).agg(F.min("best").alias("best"))
