"""Tests for archive audits and repairs against hand-computed expected rows."""

from datetime import timedelta

from scenecat.plans import archives, downloads
from tests.builders import (
    NOON,
    add_file,
    held,
    landsat_id,
    landsat_path,
    product,
    rectangle,
    replies,
    sorted_rows,
    s2_name,
    s2_path,
    scene,
    ticket,
    values_of,
)


def archive_path_for_baseline(baseline):
    return "Sentinel2/T32TPS/" + s2_name(baseline).replace(".SAFE", ".zip")


def test_reconciliation_classifies_each_file(spark, make_tables):
    misplaced_path = f"elsewhere/{landsat_id()}.tar"
    files = [(s2_path(1), 100), (s2_path(1), 70), (s2_path(1), 99), (s2_path(1), 0)]
    files += [
        (s2_path(2), 5),
        (landsat_path(landsat_id()), 5),
        (misplaced_path, 0),
        ("notes.txt", 1),
    ]
    data_dir = make_tables(
        cdse_products=[
            product(1),
            product(2, content_length=None),
            product(3, name=product(1)["name"], content_length=70),
        ],
        landsat_scenes=[scene(1, landsat_id())],
        archive_inventory=[held(*file, outdir=f"/{i}") for i, file in enumerate(files)],
    ).data_dir
    assert [
        row[2:] for row in sorted_rows(archives.archive_reconciliation(spark, data_dir))
    ] == [
        *(
            (verdict, None)
            for verdict in ("ok", "ok", "wrong_size", "empty", "ok", "ok")
        ),
        ("misplaced", landsat_path(landsat_id())),
        ("unknown", None),
    ]


def test_superseded_baseline_is_deletable_only_if_latest_is_archived_and_non_empty(
    spark, make_tables
):
    data_dir = make_tables(
        cdse_products=[product(1, name=s2_name("N0500"))],
        archive_inventory=[
            *(
                held(archive_path_for_baseline("N0400"), 7, outdir)
                for outdir in ("/a", "/b")
            ),
            held(archive_path_for_baseline("N0500"), 9, "/a"),
            held(archive_path_for_baseline("N0500"), 0, "/b"),
            held(archive_path_for_baseline("N0600"), 9, "/b"),
            held("copy/" + archive_path_for_baseline("N0300")),
        ],
    ).data_dir
    superseded_df = archives.archive_superseded_files(spark, data_dir).drop(
        "rel_path", "scene_key"
    )
    assert sorted_rows(superseded_df) == [
        ("/a", "N0400", "N0500", 7, "delete"),
        ("/b", "N0400", "N0500", 7, "upgrade"),
    ]


def test_real_time_scene_action_depends_on_best_final_version(spark, make_tables):
    best_id = landsat_id(processed="20240125")
    final_ids = [best_id, landsat_id(), landsat_id(tier="T2", processed="20240130")]
    data_dir = make_tables(
        landsat_scenes=[scene(i, display_id) for i, display_id in enumerate(final_ids)],
        archive_inventory=[
            *(
                held(landsat_path(landsat_id(tier="RT")), 0, outdir)
                for outdir in ("/a", "/b")
            ),
            held(landsat_path(best_id), 9, "/a"),
            held(landsat_path(best_id), 0, "/b"),
            held(landsat_path(landsat_id("LC09", tier="RT")), 9, "/c"),
        ],
    ).data_dir
    assert sorted_rows(
        archives.landsat_tier_upgrades(spark, data_dir).drop("rel_path")
    ) == [("/a", best_id, "delete"), ("/b", best_id, "upgrade"), ("/c", None, "wait")]


def test_duplicate_files_and_usage_rollup(spark, make_tables):
    next_day = NOON + timedelta(days=1)
    files = [
        held("f", 5),
        held("x/y/f", 5, modified_at=next_day),
        held("x/f", 6),
        held("x/e", 0),
    ]
    files += [held("f", 5, "/b"), held("e", 0, "/b")]
    data_dir = make_tables(archive_inventory=files).data_dir
    assert sorted_rows(archives.archive_duplicate_files(spark, data_dir)) == [
        ("f", 5, 3, 2, 10, "/a", "f")
    ]
    usage = archives.archive_usage_rollup(spark, data_dir).orderBy("outdir", "folder")
    assert [tuple(row.values()) for row in usage.toArrow().to_pylist()] == [
        ("/a", "", 0, 4, 1, 16, next_day),
        ("/a", "x/", 1, 3, 1, 11, next_day),
        ("/a", "x/y/", 2, 1, 0, 5, next_day),
        ("/b", "", 0, 2, 1, 5, NOON),
    ]


def test_repair_replaces_only_corrupt_files_and_is_resumable(
    spark, make_tables, workspace, tmp_path
):
    path_with_ticket = landsat_path(landsat_id())
    path_without_ticket = landsat_path(landsat_id(tier="T2"))
    before = {
        path_with_ticket: b"",
        path_without_ticket: b"",
        s2_path(1): b"torn",
        s2_path(2): b"cut",
    }
    before[s2_path(3)] = bytes(100)
    for rel_path, content in before.items():
        (tmp_path / "root/a" / rel_path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "root/a" / rel_path).write_bytes(content)
    republished = product(
        0, name=product(1)["name"], modified_at=NOON + timedelta(days=1)
    )
    data_dir = make_tables(
        cdse_products=[*map(product, (1, 2, 3)), republished],
        landsat_scenes=[scene(1, landsat_id()), scene(2, landsat_id(tier="T2"))],
        download_tickets=[ticket(1, None)],
        archive_inventory=[
            held(rel_path, len(content)) for rel_path, content in before.items()
        ],
        transfer_replies=replies("p0", 200)
        + replies("p2", 503)
        + replies(ticket(1)["url"], 200),
    ).data_dir

    def run_repair():
        outcomes = downloads.archive_repair(
            spark, data_dir, workspace.location, tmp_path / "root"
        )
        return [row[2:-1] for row in sorted_rows(outcomes)]

    assert run_repair() == [
        (0, ticket(1)["url"], "saved", 4),
        (0, None, "no_ticket", None),
        (4, "p0", "saved", 4),
        (3, "p2", "failed", None),
    ]
    files = (path for path in (tmp_path / "root").rglob("*") if path.is_file())
    after = {
        str(path.relative_to(tmp_path / "root/a")): path.read_bytes() for path in files
    }
    assert after == before | {path_with_ticket: b"data", s2_path(1): b"data"}

    add_file(data_dir, "transfer_replies", replies("p2", 503, 200, body=b"whole")[1:])
    assert run_repair()[-1] == (3, "p2", "saved", 5)
    assert workspace.table("transfers").read().where("resumed").count() == 2
    assert values_of(workspace.table("archive_inventory").read(), "size_bytes") == [
        0,
        4,
        4,
        5,
        100,
    ]


def test_file_is_retired_only_when_all_replacements_are_archived(
    spark, make_tables, workspace, tmp_path
):
    def make_version(number, baseline, tile, west=0):
        name = s2_name(baseline, tile, processed=str(number))
        return product(number, name=name, footprint=rectangle(west, 0, west + 1, 1))

    def get_rel_path(row):
        return f"Sentinel2/{row['name'].split('_')[5]}/{row['name'].replace('.SAFE', '.zip')}"

    split_products = [
        make_version(1, "N1", "A"),
        make_version(2, "N2", "A"),
        make_version(3, "N2", "A", west=5),
    ]
    other_products = [
        make_version(n, f"N{n % 2}", tile) for n, tile in enumerate("BBCC", start=4)
    ]
    real_time_path = landsat_path(landsat_id(tier="RT"))
    sizes = dict.fromkeys(
        [*map(get_rel_path, [*split_products[:2], *other_products]), real_time_path],
        100,
    )
    sizes[get_rel_path(other_products[3])] = 7
    for rel_path, size in sizes.items():
        (tmp_path / "root/a" / rel_path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "root/a" / rel_path).write_bytes(bytes(size))
    data_dir = make_tables(
        cdse_products=split_products[1:] + other_products,
        landsat_scenes=[scene(1, landsat_id())],
        archive_inventory=[held(*file) for file in sizes.items()],
        transfer_replies=replies("p3", 404) + replies("p7", 200),
    ).data_dir

    for expected_resumed in (0, 1):
        upgrades = downloads.archive_upgrade(
            spark, data_dir, workspace.location, tmp_path / "root"
        )
        assert [(*row[3:6], row[7]) for row in sorted_rows(upgrades)] == [
            (None, "no_ticket", None, False),
            (None, "held", None, False),
            ("p3", "failed", None, False),
            (None, "held", None, True),
            ("p7", "saved", 4, True),
        ]
        assert (
            workspace.table("transfers").read().where("resumed").count()
            == expected_resumed
        )
    sizes[get_rel_path(other_products[3])], retired = 4, [
        get_rel_path(other_products[0]),
        get_rel_path(other_products[2]),
    ]
    assert {
        path: (tmp_path / "root/a" / path).stat().st_size for path in sizes
    } == sizes
    assert values_of(workspace.table("retired_files").read(), "rel_path") == retired
    inventory = sorted_rows(
        workspace.table("archive_inventory").read(), "rel_path", "size_bytes"
    )
    assert inventory == sorted(file for file in sizes.items() if file[0] not in retired)
