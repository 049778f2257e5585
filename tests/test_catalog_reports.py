"""Tests for catalog-wide reports against manually computed expected rows."""

from datetime import date, timedelta

from scenecat.plans import catalogs, ingest, planning
from tests.builders import (
    NOON,
    landsat_id,
    product,
    rectangle,
    response,
    sorted_rows,
    s2_name,
    scene,
    scene_item,
)

SCENE = "S2A_MSIL1C_20240110T120000_R022_T32TPS"
DATASET = "landsat_ot_c2_l1"


def version(source_pos, baseline="N0500", processed="1", **overrides):
    return product(source_pos, name=s2_name(baseline, processed=processed), **overrides)


def after(hours):
    return NOON + timedelta(hours=hours)


def test_conflicts_and_duplicates_count_repeated_listings(spark, make_tables):
    rows = [
        version(1),
        version(2, "N0400"),
        version(3),
        version(4, product_type=None),
        product(5),
    ]
    data_dir = make_tables(cdse_products=rows).data_dir
    assert sorted_rows(catalogs.s2_baseline_conflicts(spark, data_dir)) == [
        (SCENE, 2, 3, "N0400", "N0500")
    ]
    assert sorted_rows(catalogs.s2_duplicate_scenes(spark, data_dir).drop("name")) == [
        (1, SCENE, 3, 2),
        (2, SCENE, 3, 1),
        (3, SCENE, 3, 3),
    ]


def test_overlap_is_divided_by_the_smaller_area(spark, make_tables):
    shapes = [rectangle(0, 0, 2, 2), rectangle(1, 0, 3, 1), rectangle(3, 0, 4, 1), None]
    shapes.append(rectangle(0, 0, 0, 1))
    rows = [version(i, footprint=shape) for i, shape in enumerate(shapes)]
    pairs = catalogs.s2_overlap_pairs(spark, make_tables(cdse_products=rows).data_dir)
    assert sorted_rows(pairs.drop("scene_key")) == [
        (0, 1, 4, 2, 0.5),
        (0, 2, 4, 1, 0),
        (1, 2, 2, 1, 0),
    ]


def test_curated_catalog_links_duplicates_to_retained_row(spark, make_tables):
    other_scene = [
        product(i, name=s2_name(ron="R001", processed=str(9 - i))) for i in (4, 5, 6)
    ]
    other_scene[2]["footprint"] = None
    rows = [
        version(1),
        version(2),
        version(3, "N0400"),
        *other_scene,
        product(7, name="short"),
    ]
    curated = catalogs.s2_curated_catalog(
        spark, make_tables(cdse_products=rows).data_dir
    )
    assert sorted_rows(curated.drop("scene_key")) == [
        (1, "superseded", 2),
        (2, "kept", None),
        (3, "superseded", 2),
        (4, "redundant", 5),
        (5, "kept", None),
        (6, "kept", None),
        (7, "malformed", None),
    ]


def test_lost_coverage_counts_overlaps_once(spark, make_tables):
    def make_versions(orbit, old_footprint, new_footprint):
        names = (
            s2_name(baseline, ron=f"R{orbit}")
            for baseline in ("N0400", "N0400", "N0500")
        )
        listings = enumerate(
            zip(names, (old_footprint, old_footprint, new_footprint)), 10 * orbit
        )
        return [product(i, name=name, footprint=shape) for i, (name, shape) in listings]

    rows = [
        *make_versions(1, rectangle(0, 0, 3, 1), rectangle(2, 0, 4, 1)),
        *make_versions(2, rectangle(0, 0, 1, 1), None),
        *make_versions(3, rectangle(0, 0, 25, 1), rectangle(0, 0, 24, 1)),
    ]
    losses = catalogs.s2_baseline_lost_coverage(
        spark, make_tables(cdse_products=rows).data_dir
    )
    assert sorted_rows(losses.drop("scene_key")) == [(12, 4, 0.5), (22, 1, 1)]


def test_history_excludes_baselines_already_superseded_at_publication(
    spark, make_tables
):
    publications = [
        ("N0200", 5),
        ("N0200", 0),
        ("N0300", 9),
        ("N0400", 2),
        ("N0500", 2),
    ]
    rows = [
        version(i, name, published_at=after(hours))
        for i, (name, hours) in enumerate(publications)
    ]
    rows.append(version(9, "N0600", published_at=None))
    history = catalogs.s2_baseline_history(
        spark, make_tables(cdse_products=rows).data_dir
    )
    assert history.orderBy("baseline").toArrow().to_pylist() == [
        dict(scene_key=SCENE, baseline="N0200", valid_from=NOON, valid_to=after(2)),
        dict(scene_key=SCENE, baseline="N0500", valid_from=after(2), valid_to=None),
    ]


def test_level_pairing_uses_latest_versions(spark, make_tables):
    l2a_name = s2_name("N0400").replace("MSIL1C", "MSIL2A")
    rows = [
        version(1, processed="b"),
        version(2, processed="a"),
        version(3, "N0400"),
        product(4),
    ]
    rows.append(product(5, name=l2a_name, product_type="S2MSI2A"))
    paired = catalogs.s2_level_pairing(spark, make_tables(cdse_products=rows).data_dir)
    assert sorted_rows(paired) == [
        ("S2A_20240110T120000_R004_T32TPS", "l1c_only", product(4)["name"], None, None),
        (
            "S2A_20240110T120000_R022_T32TPS",
            "both",
            s2_name(processed="a"),
            l2a_name,
            False,
        ),
    ]


def test_orbit_coverage_uses_largest_footprint_per_scene(spark, make_tables):
    rows = [
        version(1, footprint=rectangle(0, 0, 4, 1)),
        version(2, footprint=rectangle(0, 0, 1, 1)),
        product(
            3, name=s2_name().replace("S2A", "S2B"), footprint=rectangle(0, 0, 2, 1)
        ),
        product(4),
        product(5, footprint=None),
    ]
    coverage = planning.s2_orbit_coverage(
        spark, make_tables(cdse_products=rows).data_dir
    )
    assert sorted_rows(coverage) == [
        ("T32TPS", "R004", 1, 1, 0.25),
        ("T32TPS", "R022", 2, 3, 0.75),
    ]


def test_latency_uses_first_publication_per_scene(spark, make_tables):
    rows = [product(i, published_at=after(hours)) for i, hours in enumerate((-1, 1, 3))]
    rows += [version(7, published_at=after(2)), version(8, published_at=after(50))]
    rows.append(product(9, published_at=None))
    latency = catalogs.publication_latency(
        spark, make_tables(cdse_products=rows).data_dir
    )
    assert sorted_rows(latency) == [
        ("S2MSI1C", date(2024, 1, 1), 4, 3_600, 10_800, 10_800)
    ]


def test_scene_dedup_keeps_last_values_and_first_position(spark, make_tables):
    rows = [
        scene(3, "b"),
        scene(5, "a"),
        scene(8, "b", cloud_cover=None),
        scene(9, "B"),
    ]
    scenes = catalogs.landsat_scene_dedup(
        spark, make_tables(landsat_scenes=rows).data_dir
    )
    assert sorted_rows(scenes.drop("dataset", "acquired")) == [
        ("B", "e9", 10, 9, 9, 1, 2),
        ("a", "e5", 10, 5, 5, 1, 1),
        ("b", "e8", None, 3, 8, 2, 0),
    ]


def test_landsat_merge_upserts_latest_listing(spark, make_tables):
    def m2m_response(response_id, *items, **overrides):
        return response(response_id, {"data": {"results": items}}, "m2m", **overrides)

    data_dir = make_tables(
        landsat_scenes=[scene(1, "kept"), scene(2, "kept"), scene(3, "both")],
        search_responses=[
            m2m_response(
                1, scene_item("both", "latest", cloudCover=None), received_at=after(1)
            ),
            m2m_response(
                2, scene_item("both", "earlier"), scene_item("new", "lower id")
            ),
            m2m_response(
                3, scene_item("new", "first item"), scene_item("new", "last item")
            ),
        ],
    ).data_dir
    assert sorted_rows(
        ingest.landsat_catalog_merge(spark, data_dir).drop("dataset", "acquired")
    ) == [
        ("both", "latest", None, "updated"),
        ("kept", "e2", 10, "kept"),
        ("new", "last item", 5, "inserted"),
    ]


def test_catalogs_are_matched_by_acquisition(spark, make_tables):
    cdse_names = [
        landsat_id(),
        landsat_id(),
        landsat_id("LE07"),
        landsat_id("LT05"),
        "a_b_c",
    ]
    m2m_ids = [landsat_id(), landsat_id(tier="RT"), landsat_id("LE07", tier="T2")]
    m2m_ids.append(landsat_id("LC09"))
    data_dir = make_tables(
        cdse_products=[
            product(i, name=n, collection="LANDSAT-7") for i, n in enumerate(cdse_names)
        ],
        landsat_scenes=[scene(i, display_id) for i, display_id in enumerate(m2m_ids)],
    ).data_dir
    matched = catalogs.landsat_cross_catalog_match(spark, data_dir)
    assert sorted_rows(matched.drop("pathrow", "date_token")) == [
        ("LC08", "both", 1, 2, True),
        ("LC09", "m2m_only", 0, 1, False),
        ("LE07", "both", 1, 1, False),
        ("LT05", "cdse_only", 1, 0, False),
    ]


def test_quality_report_counts_failures_per_check(spark, make_tables):
    data_dir = make_tables(
        cdse_products=[
            product(1, cloud_cover=100),
            product(
                2, product_id="p1", name="short", cloud_cover=None, content_length=0
            ),
            product(3, product_id="p1", cloud_cover=100.5, content_length=None),
        ],
        landsat_scenes=[
            scene(1, cloud_cover=0),
            scene(2, "LT04_x", dataset=DATASET, cloud_cover=-1, ymax=None),
        ],
    ).data_dir
    assert sorted_rows(
        catalogs.catalog_quality_report(spark, data_dir).drop("target")
    ) == [
        ("cdse", "bad_cloud", 2, 3),
        ("cdse", "no_geometry", 0, 3),
        ("cdse", "repeated_id", 2, 3),
        ("cdse", "short_name", 1, 3),
        ("cdse", "unknown_size", 2, 3),
        ("m2m", "bad_cloud", 1, 2),
        ("m2m", "no_geometry", 1, 2),
        ("m2m", "repeated_id", 0, 2),
        ("m2m", "short_name", 1, 2),
        ("m2m", "unknown_sensor", 1, 2),
    ]
