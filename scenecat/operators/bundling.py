"""Group nearby bounding boxes into bundles using sort-tile-recursive (STR) packing.

Each group is sorted west to east and split into slices, then each slice is sorted south to north
and split into bundles (Leutenegger, Lopez and Edgington, *STR: a simple and efficient algorithm
for R-tree packing*, 1997). Both sorts are distributed across the cluster, regardless of group size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id

from scenecat.operators.ranking import number_rows
from scenecat.operators.skew import split_skewed_groups
from scenecat.session import materialize


def with_bundles(boxes: DataFrame, keys: Sequence[str], max_size: int) -> DataFrame:
    """Add a ``bundle`` ID shared by at most ``max_size`` rows per group. Only centroids are sorted."""
    with_row_id = materialize(boxes.withColumn("_row", monotonically_increasing_id()))
    centroids = with_row_id.selectExpr(
        *keys, "_row", "xmin + xmax AS x", "ymin + ymax AS y"
    )
    _, oversized_groups = split_skewed_groups(centroids, keys, max_size)
    if oversized_groups is None:
        return with_row_id.select(*boxes.columns, lit(0).cast("bigint").alias("bundle"))

    sliced = number_rows(
        oversized_groups.drop("group_rows"), keys, ["x", "y", "_row"]
    ).selectExpr(
        *centroids.columns,
        f"ceil(sqrt(group_rows / {max_size})) AS per_slice",
        f"position DIV ({max_size} * per_slice) AS slice",
    )
    bundle_ids = number_rows(sliced, [*keys, "slice"], ["y", "x", "_row"]).selectExpr(
        "_row", f"slice * per_slice + position DIV {max_size} AS bundle"
    )
    return (
        with_row_id.join(bundle_ids, "_row", "left").fillna({"bundle": 0}).drop("_row")
    )
