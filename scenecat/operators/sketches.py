"""Single-pass approximate catalog statistics using fixed-size, mergeable sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from scenecat import missions
from scenecat.functions import names
from scenecat.functions.dates import utc_month
from scenecat.functions.predicates import is_valid_cloud
from scenecat.operators.catalog import tiled_products

# 2 ** 15 HyperLogLog buckets give a standard error of about 0.6%.
_HLL_BITS = 15

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1_000

# This many counters keep the error in a tile's count below 0.05% of the total row count.
_TRACKED_TILES = 10_000


def estimate_distinct_counts(versions: DataFrame) -> DataFrame:
    """Estimate distinct scenes, products and tiles per month, per year and overall (``all``).

    Sketches are built once per month, then merged for the longer periods.
    """
    metrics = {
        "approx_scenes": col("scene_key"),
        "approx_products": col("product_id"),
        "approx_tiles": names.s2_field("name", "tile"),
    }
    monthly_sketches = versions.groupBy(utc_month("sensing_time").alias("month")).agg(
        count("*").alias("row_count"),
        *(
            hll_sketch_agg(xxhash64(v), _HLL_BITS).alias(name)
            for name, v in metrics.items()
        ),
    )
    periods = monthly_sketches.selectExpr(
        "*",
        "explode(array(left(string(month), 7), left(string(month), 4), 'all')) AS period",
    )
    return periods.groupBy("period").agg(
        F.sum("row_count").alias("row_count"),
        *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in metrics),
    )


def estimate_cloud_quantiles(products: DataFrame, scenes: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of cloud cover per tile and per path/row."""
    tiles = tiled_products(products, missions.LEVEL_1C).select(
        lit(missions.CDSE).alias("service"), col("tile_id").alias("cell"), "cloud_cover"
    )
    pathrows = scenes.where(names.landsat_well_formed("display_id")).select(
        lit(missions.M2M), names.landsat_pathrow("display_id"), "cloud_cover"
    )
    cell_stats = (
        tiles.union(pathrows)
        .where(is_valid_cloud())
        .groupBy("service", "cell")
        .agg(
            count("*").alias("value_count"),
            percentile_approx("cloud_cover", [0.1, 0.5, 0.9], _QUANTILE_ACCURACY).alias(
                "q"
            ),
        )
    )
    return cell_stats.selectExpr("*", "q[0] AS p10", "q[1] AS p50", "q[2] AS p90").drop(
        "q"
    )


def find_frequent_tiles(products: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Return tiles whose estimated share of rows with a tile ID is at least ``min_share``."""
    top_k = min(int(1 / min_share) + 1, _TRACKED_TILES)
    sketch = products.where("tile_id IS NOT NULL").selectExpr(
        f"approx_top_k(tile_id, {top_k}, {_TRACKED_TILES}) AS top",
        "count(*) AS total_rows",
    )
    tiles = sketch.selectExpr("inline(top) AS (tile_id, approx_rows)", "total_rows")
    return tiles.where(col("approx_rows") >= min_share * col("total_rows"))
