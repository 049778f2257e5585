"""Tests that compare sketches with exact results and evaluate models on held-out data."""

from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from scenecat.operators import catalog, models, sketches
from scenecat.plans import catalogs, planning
from scenecat.plans.sql import statement
from scenecat.sources.tables import SCHEMAS, Tables
from tests.builders import landsat_id, product, sorted_rows, s2_name, scene, values_of
from tests.comparing import run_sql

QUARTERS = ["q1", "q2", "q3", "q4"]


@pytest.fixture(scope="module")
def products(sample_dir):
    return pd.read_parquet(Path(sample_dir, "cdse_products.parquet"))


@pytest.fixture(scope="module")
def cloud_rows(products):
    is_valid = products.tile_id.notna() & products.cloud_cover.between(0, 100)
    return products[is_valid & (products.product_type == "S2MSI1C")]


def make_catalog_df(spark, *rows):
    return spark.createDataFrame(rows, SCHEMAS["cdse_products"])


def test_distinct_counts_are_within_five_percent(spark, sample_dir):
    exact_sql = f"""
        SELECT period, count(*), count(DISTINCT scene_key), count(DISTINCT product_id),
               count(DISTINCT t[6])
        FROM (SELECT *, strftime(sensing_time, '%Y-%m') AS month,
                     unnest([month, month[:4], 'all']) AS period
              FROM ({statement("s2_versions")}))
        GROUP BY period ORDER BY period"""
    expected = [
        tuple(row.values()) for row in run_sql(sample_dir, exact_sql).to_pylist()
    ]
    for approx_row, exact_row in zip(
        sorted_rows(catalogs.approx_distinct_scenes(spark, sample_dir)),
        expected,
        strict=True,
    ):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_cloud_quantiles_are_observed_values_within_rank_tolerance(
    spark, sample_dir, cloud_rows
):
    scenes = pd.read_parquet(Path(sample_dir, "landsat_scenes.parquet")).query(
        "0 <= cloud_cover <= 100"
    )
    pathrows = scenes.groupby(scenes.display_id.str.split("_").str[2])
    cells = {
        ("cdse", tile): rows.cloud_cover for tile, rows in cloud_rows.groupby("tile_id")
    }
    cells |= {("m2m", pathrow): rows.cloud_cover for pathrow, rows in pathrows}
    for service, cell, count, *estimates in sorted_rows(
        planning.approx_cloud_quantiles(spark, sample_dir)
    ):
        values = cells.pop((service, cell))
        assert count == len(values)
        for q, estimate in zip((0.1, 0.5, 0.9), estimates):
            assert (values == estimate).any()
            assert (values < estimate).sum() <= (q + 0.01) * count + 1
            assert (values <= estimate).sum() >= (q - 0.01) * count - 1
    assert not cells


def test_distinct_counts_handle_duplicates_and_malformed_names(spark):
    new_years_eve = datetime(2023, 12, 31, 23, 59, tzinfo=UTC)
    catalog_df = make_catalog_df(
        spark,
        *[product(1)] * 3,
        product(2, name=s2_name(tile=""), sensing_time=new_years_eve),
        product(3, name="short"),
        product(4, product_type=None),
    )
    assert sorted_rows(
        sketches.estimate_distinct_counts(catalog.s2_versions(catalog_df))
    ) == [
        ("2023", 1, 1, 1, 1),
        ("2023-12", 1, 1, 1, 1),
        ("2024", 3, 1, 1, 1),
        ("2024-01", 3, 1, 1, 1),
        ("all", 4, 2, 2, 2),
    ]


def test_quantiles_exclude_invalid_cloud_cover_and_missing_grid_cells(spark):
    cloud_covers = [7.0, None, -1.0, 100.5, float("nan")]
    s2_rows = [product(1, cloud_cover=cover) for cover in cloud_covers] + [
        product(2, tile_id=None)
    ]
    scenes = [scene(1, landsat_id(), cloud_cover=cover) for cover in cloud_covers] + [
        scene(2, "short")
    ]
    quantiles = sketches.estimate_cloud_quantiles(
        make_catalog_df(spark, *s2_rows),
        spark.createDataFrame(scenes, SCHEMAS["landsat_scenes"]),
    )
    assert sorted_rows(quantiles) == [
        ("cdse", "32TPS", 1, 7, 7, 7),
        ("m2m", "001034", 1, 7, 7, 7),
    ]


def test_finds_frequent_tiles_when_cardinality_exceeds_sketch_capacity(spark):
    tile_expr = """CASE WHEN id < 30000 THEN 'hot' WHEN id < 31000 THEN 'busy'
        WHEN id < 31490 THEN 'quiet' WHEN id < 100000 THEN string(id) END AS tile_id"""
    busy, hot = sorted_rows(
        sketches.find_frequent_tiles(spark.range(101_000).selectExpr(tile_expr))
    )
    assert busy == ("busy", pytest.approx(1_000, abs=500), 100_000)
    assert hot == ("hot", pytest.approx(30_000, abs=500), 100_000)


def test_cloud_forecast_beats_mean_baseline_without_label_leakage(
    spark, sample_dir, cloud_rows
):
    forecast = (
        planning.cloud_cover_forecast(spark, sample_dir)
        .toPandas()
        .sort_values("source_pos")
    )
    is_training = cloud_rows.sensing_time < "2024-01-01"
    assert list(forecast.source_pos) == sorted(cloud_rows[~is_training].source_pos)

    def rmse(predicted):
        return np.sqrt(((forecast.cloud_cover - predicted) ** 2).mean())

    assert forecast.predicted_cloud.between(0, 100).all()
    assert rmse(forecast.predicted_cloud) < 0.9 * rmse(
        cloud_rows[is_training].cloud_cover.mean()
    )

    flipped_labels = expr(
        "if(sensing_time >= TIMESTAMP '2024-01-01 00:00:00Z', 100 - cloud_cover, cloud_cover)"
    )
    flipped_df = Tables(spark, sample_dir)["cdse_products"].withColumn(
        "cloud_cover", flipped_labels
    )
    flipped_forecast = (
        models.forecast_cloud_cover(flipped_df).toPandas().sort_values("source_pos")
    )
    assert list(flipped_forecast.predicted_cloud) == pytest.approx(
        list(forecast.predicted_cloud)
    )


def test_size_model_halves_mae_of_mean_baseline(spark, sample_dir, products):
    predicted = (
        planning.product_size_model(spark, sample_dir)
        .toPandas()
        .merge(products, on="source_pos")
    )
    training = products[
        (products.content_length > 0) & (products.sensing_time < "2024-01-01")
    ]
    held_out = predicted[predicted.role == "test"]
    means = held_out.product_type.map(
        training.groupby("product_type").content_length.mean()
    )
    assert (predicted.predicted_bytes > 0).all()
    assert not set(predicted.source_pos) & set(training.source_pos)
    errors = [
        (held_out.actual_bytes - estimate).abs().mean()
        for estimate in (held_out.predicted_bytes, means)
    ]
    assert errors[0] < errors[1] / 2


def test_models_predict_defaults_without_training_data(spark):
    catalog_df = make_catalog_df(
        spark,
        product(1),
        product(2, footprint=None, cloud_cover=None, content_length=0),
    )
    assert values_of(models.forecast_cloud_cover(catalog_df), "predicted_cloud") == [50]
    assert sorted_rows(models.predict_sizes(catalog_df)) == [
        (1, "test", 100, 1),
        (2, "impute", None, 1),
    ]


def test_regimes_converge_and_are_independent_of_partitioning(spark, sample_dir):
    tiles = (
        planning.tile_cloud_regimes(spark, sample_dir).toPandas().sort_values("tile_id")
    )
    centroids = tiles.groupby("regime")[QUARTERS].mean()
    distances = np.linalg.norm(
        tiles[QUARTERS].to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert list(tiles.regime) == list(distances.argmin(axis=1))
    assert list(tiles.distance) == pytest.approx(distances.min(axis=1), abs=1e-6)

    repartitioned = models.cloud_regimes(
        Tables(spark, sample_dir)["cdse_products"].repartition(5)
    )
    assert sorted_rows(repartitioned, "tile_id", "regime") == list(
        zip(tiles.tile_id, tiles.regime)
    )


def test_regime_count_does_not_exceed_distinct_profiles(spark):
    rows = [
        product(
            0,
            tile_id=tile,
            cloud_cover=cover,
            sensing_time=datetime(2023, month, 1, tzinfo=UTC),
        )
        for tile, cover in {"a": 0.0, "b": 0.0, "c": 70.1}.items()
        for month in (1, 4, 7, 10)
    ]
    regimes = models.cloud_regimes(
        make_catalog_df(spark, *rows, product(0, tile_id="one quarter"))
    )
    assert sorted_rows(regimes, "tile_id", "regime") == [("a", 0), ("b", 0), ("c", 1)]


def test_empty_catalog_returns_empty_estimates(spark):
    empty_df = make_catalog_df(spark)
    assert sketches.find_frequent_tiles(empty_df).isEmpty()
    assert sketches.estimate_distinct_counts(catalog.s2_versions(empty_df)).isEmpty()
    assert models.cloud_regimes(empty_df).isEmpty()
