"""Simple models for download planning: cloud cover by location and season, and size by footprint.

The models are deterministic, and are fitted from sums that Spark aggregates before the shuffle.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    lit,
    month,
    struct,
    substring,
    when,
)

from scenecat import missions
from scenecat.functions import geometry
from scenecat.functions.dates import utc_date, utc_midnight
from scenecat.functions.predicates import is_valid_cloud, size_or_null
from scenecat.operators import catalog
from scenecat.operators.skew import broadcast_if_small, lookup
from scenecat.session import materialize

# Models are trained on products sensed before this date and evaluated on the rest.
TRAINING_END = date(2024, 1, 1)

# Weight of the prior (the parent level's estimate), expressed as a number of observed days.
_PRIOR_WEIGHT = 12

_QUARTERS = ("q1", "q2", "q3", "q4")


def forecast_cloud_cover(
    products: DataFrame, training_end: date = TRAINING_END
) -> DataFrame:
    """Return actual and predicted cloud cover for Level-1C rows sensed from ``training_end`` on.

    The prediction is a monthly climatology. Each tile and day counts once, regardless of its number
    of versions, and adjacent months get half weight. Sparse estimates shrink toward their parent
    level: tile to grid zone, zone to month, and month to the whole year.
    """
    day = utc_date("sensing_time")
    observations = _cloud_observations(products).withColumns(
        {"day": day, "month": month(day), "zone": substring("tile_id", 1, 3)}
    )
    in_training = _sensed_before(training_end)
    group_keys = ["product_type", "month", "zone", "tile_id"]
    # Keep months without training rows, at zero weight, so that the model has a row for them.
    monthly = materialize(
        observations.groupBy(*group_keys, "day")
        .agg(avg(when(in_training, col("cloud_cover"))).alias("cloud"))
        .groupBy(*group_keys)
        .agg(expr("coalesce(sum(cloud), 0) AS cloud"), count("cloud").alias("weight"))
    )
    smoothed = monthly.selectExpr("*", "explode(array(-1, 0, 1)) AS shift").withColumn(
        "month", expr("pmod(month + shift - 1, 12) + 1")
    )
    weighted_sums = [
        expr(f"sum({name} / (1 + abs(shift))) AS {name}")
        for name in ("cloud", "weight")
    ]
    posterior_mean = expr(
        f"(cloud + {_PRIOR_WEIGHT} * predicted_cloud) / (weight + {_PRIOR_WEIGHT})"
    )
    model = monthly.select(*group_keys, lit(50.0).alias("predicted_cloud"))
    for depth in range(1, len(group_keys) + 1):
        level_totals = smoothed.groupBy(group_keys[:depth]).agg(*weighted_sums)
        model = lookup(model, level_totals, group_keys[:depth])
        model = model.select(*group_keys, posterior_mean.alias("predicted_cloud"))
    return lookup(observations.where(~in_training), model, group_keys).select(
        "source_pos", "tile_id", "cloud_cover", "predicted_cloud"
    )


def predict_sizes(products: DataFrame, training_end: date = TRAINING_END) -> DataFrame:
    """Predict the size in bytes of non-training Sentinel-2 rows, labelled ``test`` or ``impute``.

    Size is modelled as area times density. Each processing level's density decreases linearly with
    cloud cover, because clouds compress well. Rows without an area fall back to the level's mean.
    """
    size = size_or_null("content_length")
    samples = catalog.s2_products(products).select(
        "source_pos",
        "product_type",
        size.alias("actual_bytes"),
        (size.isNotNull() & _sensed_before(training_end)).alias("in_training"),
        when(is_valid_cloud(), col("cloud_cover")).alias("cloud"),
        geometry.geojson_area("footprint").alias("area"),
    )
    samples = materialize(samples)

    def per_area_sql(term: str) -> str:
        filter_clause = (
            f"FILTER (WHERE area >= {geometry.MIN_AREA} AND cloud IS NOT NULL)"
        )
        return f"try_divide(sum({term}) {filter_clause}, sum(area) {filter_clause})"

    moments = (
        samples.where("in_training")
        .groupBy("product_type")
        .agg(
            avg("actual_bytes").alias("mean_bytes"),
            F.min("actual_bytes").alias("min_bytes"),
            expr(per_area_sql("double(actual_bytes)")).alias("density"),
            expr(per_area_sql("actual_bytes * cloud")).alias("density_cloud"),
            expr(per_area_sql("area * cloud")).alias("mean_cloud"),
            expr(per_area_sql("area * cloud * cloud")).alias("cloud_square"),
        )
    )
    # Adding 1 to the variance regularizes the slope toward zero when cloud cover barely varies.
    slope = "(density_cloud - density * mean_cloud) / (cloud_square - pow(mean_cloud, 2) + 1)"
    fitted = f"area * (density + coalesce({slope} * (cloud - mean_cloud), 0))"
    prediction = (
        f"coalesce(if(area >= {geometry.MIN_AREA}, {fitted}, NULL), mean_bytes)"
    )
    moments = broadcast_if_small(materialize(moments))
    return lookup(
        samples.where("NOT in_training"), moments, ["product_type"], "left"
    ).selectExpr(
        "source_pos",
        "if(actual_bytes IS NULL, 'impute', 'test') AS role",
        "actual_bytes",
        f"greatest({prediction}, min_bytes, 1D) AS predicted_bytes",
    )


def cloud_regimes(products: DataFrame, num_regimes: int = 4) -> DataFrame:
    """Cluster tiles by their four quarterly mean cloud covers, running k-means to convergence.

    While there are too few centroids, the tile farthest from its centroid becomes a new one. This
    initializes the clusters deterministically and reseeds empty ones. Only centroids and candidate
    seeds are collected to the driver.
    """
    quarter = F.quarter(utc_date("sensing_time"))
    quarterly_means = (
        avg(when(quarter == number, col("cloud_cover"))).alias(name)
        for number, name in enumerate(_QUARTERS, start=1)
    )
    tiles = materialize(
        _cloud_observations(products).groupBy("tile_id").agg(*quarterly_means).dropna()
    )

    # Decimal sums are independent of row order, so converged centroids repeat exactly.
    centroid_sql = ", ".join(
        f"double(avg(CAST({q} AS decimal(16, 12))))" for q in _QUARTERS
    )
    centroids, history = [(0.0,) * len(_QUARTERS)], []
    while centroids and centroids not in history:
        history.append(centroids)
        clusters = (
            _assign_nearest_regime(tiles, centroids)
            .groupBy("regime")
            .agg(
                expr(f"array({centroid_sql}) AS centre"),
                F.max(struct("distance", array(*_QUARTERS))).alias("worst"),
            )
            .collect()
        )
        new_centroids = {tuple(cluster.centre) for cluster in clusters}
        max_distance, farthest_point = max(
            (cluster.worst for cluster in clusters), default=(0, None)
        )
        if len(new_centroids) < num_regimes and max_distance > 1e-9:
            new_centroids.add(tuple(farthest_point))
        centroids = sorted(new_centroids)
    return _assign_nearest_regime(tiles, history[-1])


def _assign_nearest_regime(
    tiles: DataFrame, centroids: list[tuple[float, ...]]
) -> DataFrame:
    def distance_struct_sql(regime: int, centroid: tuple[float, ...]) -> str:
        squared_distance = " + ".join(
            f"pow({q} - {value!r}D, 2)" for q, value in zip(_QUARTERS, centroid)
        )
        return f"struct(sqrt({squared_distance}) AS distance, {regime} AS regime)"

    distances = ", ".join(
        distance_struct_sql(regime, centroid)
        for regime, centroid in enumerate(centroids)
    )
    return tiles.selectExpr("*", f"array_min(array({distances})) AS nearest").select(
        *tiles.columns, "nearest.regime", "nearest.distance"
    )


def _cloud_observations(products: DataFrame) -> DataFrame:
    return catalog.tiled_products(products, missions.LEVEL_1C).where(is_valid_cloud())


def _sensed_before(cutoff_date: date) -> Column:
    return col("sensing_time") < utc_midnight(lit(cutoff_date))
