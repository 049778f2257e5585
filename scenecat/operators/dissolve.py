"""Compute the union area of each group's shapes, for groups of any size.

Each group starts as a single *cell*: the bounds (``WINDOW_COLUMNS``) within which its area is
measured. Skewed cells are recursively subdivided to spread out their small shapes, while their
large shapes are unioned in chunks. Cell areas are additive, so no task needs the whole group or
its full union geometry.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)

from scenecat.functions import geometry
from scenecat.functions.geometry import BBOX_COLUMNS, WINDOW_COLUMNS
from scenecat.functions.outlines import union_edges
from scenecat.operators.skew import split_skewed_groups, with_group_stats
from scenecat.session import materialize, repartition_across_cores

# Maximum number of shapes collected into one row for a union.
MAX_SHAPES_PER_ROW = 128

_SPLITS_PER_AXIS = 8

# A shape's bounding box clipped to its cell, and the longer side of the clipped box.
_CLIPPED_BOX_EXPRS = (
    *("greatest(xmin, west) AS xmin", "greatest(ymin, south) AS ymin"),
    *("least(xmax, east) AS xmax", "least(ymax, north) AS ymax"),
)
_EXTENT = "greatest(xmax - xmin, ymax - ymin)"


def covered_areas(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``union_area`` of each group's footprints, clipped to ``WINDOW_COLUMNS`` if present.

    Footprints are deduplicated before the shuffle. Groups that cover no area may be omitted.
    """
    if not set(WINDOW_COLUMNS) <= set(df.columns):
        infinite_bounds = (lit(sign * float("inf")) for sign in (-1, -1, 1, 1))
        df = df.withColumns(dict(zip(WINDOW_COLUMNS, infinite_bounds)))
    footprints = repartition_across_cores(
        df.select(*keys, *WINDOW_COLUMNS, "footprint").distinct(), "footprint", *keys
    )
    shapes = footprints.select(
        *keys, *WINDOW_COLUMNS, geometry.parse_shape_columns("footprint")
    )
    shapes = _clip_to_cells(
        shapes.withColumn("edges", geometry.edges("polygons")), keys
    )
    return (
        _compute_cell_areas(shapes, keys)
        .groupBy(*keys)
        .agg(F.sum("area").alias("union_area"))
    )


def _compute_cell_areas(shapes: DataFrame, keys: Sequence[str]) -> DataFrame:
    cell_keys = [*keys, *WINDOW_COLUMNS]
    non_skewed, skewed = split_skewed_groups(
        materialize(shapes), cell_keys, MAX_SHAPES_PER_ROW
    )
    merged = _merge(non_skewed, cell_keys).withColumn(
        "frame", geometry.bbox_edges(BBOX_COLUMNS)
    )
    areas = merged.select(
        *keys, geometry.intersection_area("edges", "frame").alias("area")
    )
    return (
        areas
        if skewed is None
        else areas.union(
            _compute_cell_areas(_subdivide_skewed_cells(skewed, keys), keys)
        )
    )


def _subdivide_skewed_cells(skewed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Shrink each cell to its shapes' bounds, union large shapes, and split it if any are small."""
    bbox_aggs = dict(
        zip(
            (f"hull_{cell_size}" for cell_size in WINDOW_COLUMNS),
            geometry.bbox_aggregates(),
        )
    )
    with_stats = with_group_stats(
        skewed, [*keys, *WINDOW_COLUMNS], smallest=expr(f"min({_EXTENT})"), **bbox_aggs
    )
    cell_size = "greatest(east - west, north - south)"
    step = f"{cell_size} / if(smallest * {_SPLITS_PER_AXIS} <= {cell_size}, {_SPLITS_PER_AXIS}, 1)"
    with_stats = with_stats.withColumns(
        dict(zip(WINDOW_COLUMNS, map(col, bbox_aggs)))
    ).withColumn("step", expr(step))

    is_small = expr(f"{_EXTENT} * {_SPLITS_PER_AXIS} <= {cell_size}")
    chunk_id = pmod(xxhash64("edges"), ceil(col("group_rows") / MAX_SHAPES_PER_ROW))
    large_shapes = with_stats.where(~is_small).withColumn("chunk", chunk_id)
    merged = _merge(large_shapes, [*keys, *WINDOW_COLUMNS, "step", "chunk"])
    shapes = with_stats.where(is_small).unionByName(merged, allowMissingColumns=True)

    for start, end, low, high in zip(
        WINDOW_COLUMNS, WINDOW_COLUMNS[2:], BBOX_COLUMNS, BBOX_COLUMNS[2:]
    ):
        cell_indices = f"sequence(floor(({low} - {start}) / step), floor(({high} - {start}) / step))"
        bounds = {
            start: f"{start} + cut * step",
            end: f"least({start} + (cut + 1) * step, {end})",
        }
        shapes = shapes.withColumn("cut", explode(expr(cell_indices))).withColumns(
            {name: expr(bound) for name, bound in bounds.items()}
        )
    return _clip_to_cells(shapes, keys).distinct()


def _clip_to_cells(shapes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Clip each shape's ``BBOX_COLUMNS`` to its cell, and drop shapes whose clipped box is empty."""
    clipped = shapes.where(geometry.has_bbox()).selectExpr(
        *keys, *WINDOW_COLUMNS, *_CLIPPED_BOX_EXPRS, "edges"
    )
    return clipped.where("xmin < xmax AND ymin < ymax")


def _merge(shapes: DataFrame, keys: Sequence[str]) -> DataFrame:
    grouped = repartition_across_cores(shapes, *keys).groupBy(*keys)
    grouped = grouped.agg(
        collect_list("edges").alias("shapes"), *geometry.bbox_aggregates()
    )
    return grouped.select(*keys, *BBOX_COLUMNS, union_edges("shapes").alias("edges"))
