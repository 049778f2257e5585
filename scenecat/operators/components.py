"""Find connected components of intersecting boxes without enumerating every intersecting pair."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, pmod, struct, xxhash64

from scenecat.functions.geometry import BBOX_COLUMNS
from scenecat.operators.box_join import find_intersecting_boxes
from scenecat.operators.skew import lookup
from scenecat.session import materialize

# Each clique's boxes are first pruned within this many hash buckets, then across the whole clique.
_PRUNE_BUCKETS = 1024

# Reusing a hash seed for a few steps contracts star graphs quickly; reseeding shortens chains.
_STEPS_PER_ORDER = 4


def box_components(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add a ``component`` ID shared by rows with equal ``keys`` and transitively intersecting boxes.

    Boxes with the same anchor point all intersect, so they form a clique and need no pairwise
    comparison. Cliques are then connected using only their non-dominated boxes, which extend
    furthest towards some corner.
    """
    anchors = (
        _anchor_coordinate("xmin", "xmax").alias("x"),
        _anchor_coordinate("ymin", "ymax").alias("y"),
    )
    with_node = materialize(df.withColumn("node", struct(*keys, *anchors)))
    boxes = with_node.select(*keys, "node", *BBOX_COLUMNS).distinct()
    bucket = pmod(xxhash64(*BBOX_COLUMNS), lit(_PRUNE_BUCKETS))
    partially_pruned = _drop_dominated_boxes(
        boxes.withColumn("_portion", bucket), ["node", "_portion"]
    )
    outer_boxes = materialize(
        _drop_dominated_boxes(partially_pruned.drop("_portion"), ["node"])
    )
    edges = materialize(find_intersecting_boxes(outer_boxes, "node", keys))
    labelled = lookup(with_node, connected_components(edges), ["node"], "left")
    return labelled.select(
        *df.columns, coalesce("component", "node").alias("component")
    )


def connected_components(edges: DataFrame, step: int = 0) -> DataFrame:
    """Return ``node`` and ``component`` for every endpoint of the ``(node, other)`` edges.

    Uses randomized contraction: each node is mapped to the lowest-hash node among itself and its
    neighbours, and the contracted graph is solved recursively. This takes a logarithmic number of
    steps for any graph shape (Bögeholz, Brand and Todor, *In-database connected component
    analysis*, 2020).
    """
    seed = step // _STEPS_PER_ORDER
    hashed_endpoints = ", ".join(
        f"struct(xxhash64({seed}, {col}), {col} AS id)" for col in ("node", "other")
    )
    candidate_parents = edges.selectExpr(
        "explode(array(node, other)) AS member", f"least({hashed_endpoints}) AS choice"
    )
    parents = (
        candidate_parents.groupBy("member")
        .agg(F.min("choice")["id"])
        .toDF("node", "parent")
    )
    parents = materialize(parents)

    def map_to_parent(df: DataFrame, endpoint_col: str) -> DataFrame:
        joined = lookup(df, parents.toDF(endpoint_col, "parent"), [endpoint_col])
        return joined.drop(endpoint_col).withColumnRenamed("parent", endpoint_col)

    contracted = map_to_parent(map_to_parent(edges, "node"), "other").where(
        "node != other"
    )
    contracted = contracted.selectExpr(
        "least(node, other) AS node", "greatest(node, other) AS other"
    )
    contracted = materialize(contracted.distinct())
    if contracted.isEmpty():
        return parents.toDF("node", "component")
    parent_components = connected_components(contracted, step + 1).toDF(
        "parent", "component"
    )
    return lookup(parents, parent_components, ["parent"], "left").selectExpr(
        "node", "coalesce(component, parent) AS component"
    )


def _anchor_coordinate(low: str, high: str) -> Column:
    """Return a point in the interval, snapped to a power-of-two grid spaced close to its length."""
    spacing = f"pow(2, floor(log2({high} - {low})))"
    return expr(f"greatest({low}, {high} - pmod({high}, {spacing}))")


def _drop_dominated_boxes(boxes: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Drop boxes that are dominated towards all four corners by other boxes in their partition."""
    is_non_dominated = lit(False)
    for sort_order in (F.col("xmin").asc(), F.col("xmax").desc()):
        window_spec = Window.partitionBy(*partition_cols).orderBy(
            sort_order, xxhash64(*BBOX_COLUMNS)
        )
        window_spec = window_spec.rowsBetween(Window.unboundedPreceding, -1)
        is_dominated = (F.col("ymax") <= F.max("ymax").over(window_spec)) & (
            F.col("ymin") >= F.min("ymin").over(window_spec)
        )
        is_non_dominated |= ~is_dominated.eqNullSafe(True)
    return boxes.withColumn("_outer", is_non_dominated).where("_outer").drop("_outer")
