"""Tests for boundary conditions, defaults and filter order in Sentinel and Landsat searches."""

from datetime import UTC, date, datetime, timedelta

import pytest

from scenecat.client import Client
from scenecat.operators import cdse_search
from scenecat.plans import search as jobs
from scenecat.workflows.searching import build_search_criteria
from tests.builders import (
    LON_LAT_WKT,
    feature,
    landsat_id,
    polygon,
    product,
    rectangle,
    box_ring,
    sorted_rows,
    s2_name,
    scene,
    search,
    shapefile,
    values_of,
)

START = datetime(2024, 1, 1, tzinfo=UTC)
END = datetime(2024, 2, 1, tzinfo=UTC)
ONE_MICROSECOND = timedelta(microseconds=1)


def group_results_by_search(results_df):
    results_by_search = {}
    for search_id, source_pos in sorted_rows(results_df, "search_id", "source_pos"):
        results_by_search.setdefault(search_id, []).append(source_pos)
    return results_by_search


def test_sentinel_search_bounds_are_exclusive(make_tables):
    clouds = [
        product(i, cloud_cover=c)
        for i, c in enumerate([89.9, -1, 90, None, float("nan")])
    ]
    timestamps = [START + ONE_MICROSECOND, END - ONE_MICROSECOND, START, END]
    times = [product(i, sensing_time=t) for i, t in enumerate(timestamps, start=10)]
    footprints = [
        product(20, footprint=None),
        product(21, footprint=rectangle(181, 0, 182, 1)),
    ]
    client = Client(make_tables(cdse_products=clouds + times + footprints))
    results_df = client.find_sentinel("2024-1-1", "2024-02-01")
    assert values_of(results_df, "source_pos") == [0, 1, 10, 11]


def test_filters_apply_in_order_and_only_to_sentinel_2(spark, make_tables):
    landsat = dict(name=landsat_id("LE07"), collection="LANDSAT-7", product_type="L1TP")
    synergy = dict(
        name="S3A_SY_2_SYN____1", collection="SENTINEL-3", product_type="SY_2_SYN___"
    )
    tables = make_tables(
        cdse_products=[
            product(1, name=s2_name("N0400")),
            product(2, name=s2_name("N0500"), cloud_cover=95),
            product(3, name="S2A_MSIL1C_broken"),
            *(product(i, **landsat) for i in (4, 5)),
            *(product(i, **synergy) for i in (6, 7)),
        ],
        searches=[
            search(1),
            search(2, max_cc=100),
            search(3, max_cc=100, filter_baseline=False),
            search(
                4, max_cc=100, filter_baseline=False, filter_date=False, ron_list=[]
            ),
            search(5, ron_list=[None, "R022"]),
            search(6, ron_list=[None, "r022"]),
            search(
                7, data_collection="LANDSAT-7", tile_list=["T99"], ron_list=["R999"]
            ),
            search(
                8, data_collection="SY_2_SYN___", tile_list=["S3A"], ron_list=["R999"]
            ),
            search(9, data_collection="SY_2_SYN___", tile_list=["S3B"]),
            search(10, date_start=date(2024, 2, 1), date_end=date(2024, 1, 1)),
        ],
    )
    results = group_results_by_search(jobs.cdse_search(spark, tables.data_dir))
    assert results == {1: [1], 2: [2], 3: [1], 4: [1, 2], 5: [1], 7: [4, 5], 8: [6, 7]}


@pytest.mark.parametrize("unindexed", [cdse_search.MAX_UNINDEXED_TILE_SEARCHES, 0])
def test_tile_list_matches_substrings_of_product_name(
    make_tables, monkeypatch, unindexed
):
    monkeypatch.setattr(cdse_search, "MAX_UNINDEXED_TILE_SEARCHES", unindexed)
    cases = [
        (["32TPS"], [1]),
        (["T32T"], [1, 2]),
        (["T32TP", "32TPS", "32TPS", "T33UAA_2"], [1, 3]),
        (["10T12"], [1, 2, 3]),
        (["UAA", None], [3]),
        ([""], [1, 2, 3]),
        ([], [1, 2, 3]),
        (["t32tps"], None),
        ([None], None),
    ]
    tiles = ["T32TPS", "T32TQS", "T33UAA"]
    tables = make_tables(
        cdse_products=[
            product(i, name=s2_name(tile=t)) for i, t in enumerate(tiles, start=1)
        ]
        + [product(4, footprint=None)],
        searches=[
            search(i, tile_list=tile_list) for i, (tile_list, _) in enumerate(cases)
        ],
    )
    results = group_results_by_search(
        cdse_search.cdse_hits(build_search_criteria(tables), tables["cdse_products"])
    )
    assert [results.get(i) for i in range(len(cases))] == [
        expected for _, expected in cases
    ]


def test_invalid_searches_are_rejected_with_reason(spark, make_tables, workspace):
    tables = make_tables(
        cdse_products=[product(1)],
        aoi_features=[
            feature(1, "void", None),
            feature(2, "swiss", rectangle(0, 0, 1, 1), 2056),
        ],
        searches=[
            search(1, data_collection="s2msi1c"),
            search(2, aoi_id="Void"),
            search(3, aoi_id="void"),
            search(4, aoi_id="swiss"),
        ],
    )
    assert jobs.cdse_search(spark, tables.data_dir, workspace.location).isEmpty()
    assert sorted_rows(workspace.table("rejects").read(), "search_id", "reason") == [
        (1, "unsupported_collection"),
        (2, "unknown_aoi"),
        (3, "empty_aoi"),
        (4, "unsupported_crs"),
    ]
    with pytest.raises(ValueError, match="unsupported_collection"):
        Client(tables).find_sentinel(
            "2024-01-01", "2024-02-01", data_collection="SENTINEL-2"
        )


def test_single_search_intersects_shapefile_bbox_with_exact_footprint(
    make_tables, tmp_path
):
    (tmp_path / "río 1.shp").write_bytes(
        shapefile([box_ring(3, 3, 3.1, 3.1)], [box_ring(4.9, 4.9, 5, 5)])
    )
    (tmp_path / "río 1.prj").write_text(LON_LAT_WKT)
    between_features = product(1, footprint=rectangle(3.5, 3.5, 4, 4))
    bbox_only_match = product(2, footprint=polygon([[0, 0], [4, 0], [0, 4], [0, 0]]))
    tables = make_tables(cdse_products=[between_features, bbox_only_match])
    results_df = Client(tables).find_sentinel(
        date(2024, 1, 1), date(2024, 2, 1), str(tmp_path / "río 1.shp")
    )
    assert sorted_rows(results_df, "source_pos", "tile", "cloud_cover") == [
        (1, "T32TPS", 10)
    ]


def test_landsat_search_bounds_are_inclusive(spark, make_tables):
    cloud_scenes = [
        scene(i, cloud_cover=c) for i, c in enumerate([0, 50, -1, 50.1, None])
    ]
    days = [date(2024, 1, 1), date(2024, 2, 1), date(2023, 12, 31), date(2024, 2, 2)]
    date_scenes = [scene(i, acquired=day) for i, day in enumerate(days, start=10)]
    tables = make_tables(
        landsat_scenes=[
            *cloud_scenes,
            *date_scenes,
            scene(20, xmax=0.9),
            scene(21, ymin=None),
        ]
    )
    aoi_df = spark.createDataFrame(
        [(None, rectangle(1, 1, 2, 2))], "epsg int, geometry string"
    )
    results_df = Client(tables).find_landsat(
        "2024-01-01", "2024-02-01", aoi_df, max_cc=50
    )
    assert values_of(results_df, "source_pos") == [0, 1, 10, 11]


def test_sensors_select_datasets_and_dedup_keeps_last_record_at_first_position(
    spark, make_tables
):
    sensors = ["LC08", "LC09", "LC08", "LT04"]
    tables = make_tables(
        landsat_scenes=[
            scene(i, landsat_id(sensor)) for i, sensor in enumerate(sensors)
        ],
        searches=[
            search(1, "m2m", sat_list=["LC08", "LC08", None]),
            search(2, "m2m", sat_list=[]),
            search(3, "m2m", sat_list=["LT04", "lc08"]),
        ],
    )
    assert sorted_rows(
        jobs.landsat_search(spark, tables.data_dir),
        "search_id",
        "position",
        "entity_id",
    ) == [
        (1, 0, "e2"),
        (1, 1, "e1"),
        (2, 0, "e3"),
        (2, 1, "e2"),
        (2, 2, "e1"),
    ]
