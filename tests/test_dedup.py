"""Tests for baseline and footprint deduplication, using windows or, for skewed scenes, joins."""

import random
from itertools import count

import pytest

from scenecat.operators import catalog, dedup
from scenecat.plans.sql import statement
from scenecat.sources.tables import SCHEMAS
from tests.builders import (
    polygon,
    product,
    rectangle,
    sorted_rows,
    s2_name,
    random_concave_ring,
)
from tests.comparing import assert_matches_sql

# Each case is (a scene's baselines in listing order, indices of the rows expected to be kept).
BASELINE_CASES = [
    (["N0400"], [0]),
    (["N0500", "N0400"], [0]),
    (["N0500", "N0500"], [0, 1]),
    (["N0500", "N0400", "N0500"], [2]),
    (["N0400", "N0500", "N0400"], [1]),
    (["n0400", "N0500"], [0]),
]

# Each case is (a scene's footprint x ranges in name order, indices of the rows expected to be kept).
FOOTPRINT_CASES = [
    ([(0, 1), (0, 1)], [0]),
    ([(0, 1), (0, 10)], [1]),
    ([(0, 5), (5, 10)], [0, 1]),
    ([(0, 20), (1, 21)], [0]),
    ([(0, 16), (1, 17)], [0, 1]),
    ([(0, 64), (2, 65), (6, 68)], [0]),
    ([(0, 1), (0, 0), (0, 0), None, None], [0, 1, 2, 3, 4]),
]


def versions(spark, rows):
    return catalog.s2_versions(spark.createDataFrame(rows, SCHEMAS["cdse_products"]))


def group_kept_rows_by_case(kept_df, cases):
    ids = [
        tuple(map(int, product_id.split("/")))
        for (product_id,) in sorted_rows(kept_df, "product_id")
    ]
    return [[row for case, row in ids if case == i] for i in range(len(cases))]


def test_baseline_rule(spark):
    positions = count()
    rows = [
        product(
            next(positions),
            product_id=f"{case}/{row}",
            name=s2_name(baseline, f"T{case}"),
        )
        for case, (baselines, _) in enumerate(BASELINE_CASES)
        for row, baseline in enumerate(baselines)
    ]
    latest_df = dedup.keep_latest_baseline(versions(spark, rows))
    flagged_df = dedup.flag_duplicate_versions(
        versions(spark, rows), by_footprint=False
    ).where("kept")
    for kept_df in (latest_df, flagged_df, dedup.keep_latest_baseline(latest_df)):
        assert group_kept_rows_by_case(kept_df, BASELINE_CASES) == [
            expected for _, expected in BASELINE_CASES
        ]


@pytest.mark.parametrize("window_rows", [dedup.MAX_WINDOW_ROWS, 1])
def test_footprint_rule(spark, monkeypatch, window_rows):
    monkeypatch.setattr(dedup, "MAX_WINDOW_ROWS", window_rows)
    descending_positions = count(1000, -1)
    rows = [
        product(
            next(descending_positions),
            product_id=f"{case}/{row}",
            name=s2_name(tile=f"T{case}", processed=str(row)),
            footprint=x_range and rectangle(x_range[0], 0, x_range[1], 1),
        )
        for case, (x_ranges, _) in enumerate(FOOTPRINT_CASES)
        for row, x_range in enumerate(x_ranges)
    ]
    kept_df = dedup.flag_duplicate_versions(versions(spark, rows)).where("kept")
    assert group_kept_rows_by_case(kept_df, FOOTPRINT_CASES) == [
        expected for _, expected in FOOTPRINT_CASES
    ]


def test_skewed_scene_classification_matches_all_pairs_comparison(make_tables):
    rng = random.Random(3)
    rings = [
        random_concave_ring(rng, rng.uniform(3, 6), 0, rng.uniform(0.2, 1))
        for _ in range(40)
    ]

    def make_near_duplicate():
        shift = rng.randrange(4) / 100
        scale = 1 + rng.randrange(4) / 100
        return polygon(
            [[x + shift, y * (scale + shift / 7)] for x, y in rng.choice(rings)]
        )

    names = [s2_name(processed=str(i % 7)) for i in range(330)]
    names += [s2_name(f"N0{i % 3}", "T2") for i in range(150)]
    names += [s2_name(tile=f"T{rng.randrange(3, 30)}") for _ in range(120)] + [
        "short_name"
    ]
    rows = [
        product(i, name=name, footprint=make_near_duplicate() if i % 50 else None)
        for i, name in enumerate(names)
    ]
    tables = make_tables(cdse_products=rows)
    classified_df = dedup.classify_products(tables["cdse_products"])
    classified_df = classified_df.select(
        "source_pos", "scene_key", "verdict", "beaten_by"
    )
    assert_matches_sql(classified_df, tables.data_dir, statement("s2_curated_catalog"))
