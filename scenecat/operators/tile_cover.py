"""Select a small set of Sentinel-2 tiles that covers an AOI's vertices, using greedy set cover."""

import heapq
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, desc, row_number, sort_array

from scenecat.operators import aoi
from scenecat.operators.box_join import box_join
from scenecat.operators.skew import lookup
from scenecat.operators.spatial_joins import tile_extents
from scenecat.session import materialize


def tile_cover(features: DataFrame, products: DataFrame) -> DataFrame:
    """Return the covering tiles for each AOI that has a bounding box, in selection order.

    Each row includes the number of vertices the tile newly covers and the number still uncovered.
    """
    rejected = aoi.get_rejected_features(features.where(~aoi.is_supported_crs()))
    rejected = rejected.where("reason = 'unsupported_crs'").select("aoi_id").distinct()
    vertices = aoi.aoi_vertices(lookup(features, rejected, ["aoi_id"], "left_anti"))
    points = materialize(
        vertices.groupBy("aoi_id", "lon", "lat").agg(count("*").alias("points"))
    )
    point_boxes = points.selectExpr(
        "*", "lon AS xmin", "lat AS ymin", "lon AS xmax", "lat AS ymax"
    )
    # Vertices in the same set of tiles are interchangeable, so group them into one weighted region.
    regions = (
        box_join(point_boxes, materialize(tile_extents(products)))
        .groupBy(*points.columns)
        .agg(sort_array(collect_list("tile_id")).alias("tiles"))
        .groupBy("aoi_id", "tiles")
        .agg(F.sum("points").alias("points"))
    )
    totals = points.groupBy("aoi_id").agg(F.sum("points").alias("total"))
    selection_window = Window.partitionBy("aoi_id").orderBy(
        desc("new_points"), "tile_id"
    )
    return (
        greedy_set_cover(regions)
        .join(totals, "aoi_id")
        .select(
            "aoi_id",
            row_number().over(selection_window).alias("pick_no"),
            "tile_id",
            "new_points",
            (col("total") - F.sum("new_points").over(selection_window)).alias(
                "points_left"
            ),
        )
    )


def greedy_set_cover(regions: DataFrame) -> DataFrame:
    """Run greedy set cover on ``(aoi_id, tiles, points)``, returning each tile's ``new_points``.

    Each AOI is processed in a single task. Its region count is bounded by the mission's tiling
    grid, regardless of vertex count or catalog size.
    """
    schema = "aoi_id string, tile_id string, new_points bigint"
    return regions.groupBy("aoi_id").applyInArrow(_pick_tiles, schema)


def _pick_tiles(regions: pa.Table) -> pa.Table:
    """Select the tiles for one AOI using lazy greedy evaluation.

    Marginal gains never increase, so the top of the heap is the best tile unless its gain is stale.
    """
    uncovered_points = regions["points"].to_pylist()
    regions_by_tile = defaultdict(list)
    for region, tiles in enumerate(regions["tiles"].to_pylist()):
        for tile in tiles:
            regions_by_tile[tile].append(region)

    def heap_entry(tile: str) -> tuple[int, str]:
        return -sum(uncovered_points[region] for region in regions_by_tile[tile]), tile

    heap = sorted(map(heap_entry, regions_by_tile))
    selected = []
    while heap:
        best = heapq.heappop(heap)
        neg_gain, tile = current = heap_entry(best[1])
        if current == best:
            selected.append(
                {
                    "aoi_id": regions["aoi_id"][0],
                    "tile_id": tile,
                    "new_points": -neg_gain,
                }
            )
            for region in regions_by_tile[tile]:
                uncovered_points[region] = 0
        elif neg_gain:
            heapq.heappush(heap, current)
    return pa.Table.from_pylist(selected)
