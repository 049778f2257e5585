"""Tests for WARC round trips and recovery from corrupt archives. All corruption is synthetic."""

import base64
import gzip
import hashlib
import io
import random
from http.client import parse_headers
from itertools import accumulate

import pytest

from scenecat.llm import warc, warc_records
from scenecat.llm.warc_records import gzip_record, recover_records
from tests.builders import sorted_rows
from tests.llm.corpus import with_conflicting_columns, random_text


def member(number, payload=None):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": number,
        "WARC-Date": "2024-01-10",
    }
    return gzip_record(
        headers, payload or random_text(random.Random(number), 60).encode(), 6
    )


def plain(number, payload=None):
    return gzip.decompress(member(number, payload))


def read_warc_entries(content, max_bytes=1 << 20):
    return list(recover_records(io.BytesIO(content), len(content), max_bytes))


def outline(content, **limits):
    return [
        e.damage or int(e.headers["warc-record-id"])
        for e in read_warc_entries(content, **limits)
    ]


@pytest.mark.parametrize(
    ("damaged", "damage"),
    [
        (member(2)[:-8] + bytes(8), "bad_gzip"),
        (b"\x1f\x8b\x08 junk WARC/1.1\r\n more junk", "bad_gzip"),
        (bytes(40_000), "no_version_line"),
        (gzip.compress(b"no record"), "no_version_line"),
        (gzip.compress(b""), "no_version_line"),
        (plain(2, b"abcd").replace(b"abcd", b"abxd"), "bad_digest"),
        (plain(2, b"abcd").replace(b"Length: 4", b"Length: 9"), "bad_length"),
        (plain(2, b"abcd").replace(b"Length: 4", b"Length: 99999999"), "cut_off"),
        (plain(2, b"abcd").replace(b"Length: 4", b"Length: -4"), "bad_header"),
        (plain(2).replace(b"WARC-Date:", b"WARC-Date"), "bad_header"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
@pytest.mark.parametrize("sound", [member, plain])
def test_corrupt_record_does_not_affect_adjacent_records(sound, damaged, damage):
    content = sound(1) + damaged + sound(3)
    assert outline(content) == [1, damage, 3]
    assert read_warc_entries(content)[1][:2] == (len(sound(1)), len(damaged))


@pytest.mark.parametrize("sound", [member, plain])
def test_random_corruption_preserves_intact_records_and_accounts_for_every_byte(sound):
    rng = random.Random(15)
    for _ in range(150):
        records = list(map(sound, range(8)))
        corrupted_ids = rng.sample(range(8), 3)
        for record_id in corrupted_ids:
            start = rng.randrange(len(records[record_id]) - 40)
            record = records[record_id]
            noise = rng.randbytes(rng.randrange(9))
            records[record_id] = record[:start] + noise + record[start + 30 :]
        content = b"".join(records)
        assert [
            n for n in outline(content) if n in range(8) and n not in corrupted_ids
        ] == [n for n in range(8) if n not in corrupted_ids]
        entries = read_warc_entries(content)
        boundaries = accumulate((entry.length for entry in entries), initial=0)
        assert [*(entry.offset for entry in entries), len(content)] == list(boundaries)


def test_reads_edge_case_layouts():
    assert outline(plain(1, plain(2)) + member(3, member(4))) == [1, 3]
    assert outline(gzip.compress(plain(1) + b"?" + plain(2))) == [
        1,
        "no_version_line",
        2,
    ]
    assert outline(member(1) + member(2)[:-3]) == [1, "cut_off"]
    assert outline(member(1, bytes(5_000)) + member(2), max_bytes=2_000) == [
        "oversized",
        2,
    ]
    assert outline(b"") == []
    (folded_entry,) = read_warc_entries(
        plain(1).replace(b"resource", b"resource\r\nNote: a\r\n\tb")
    )
    assert folded_entry.headers["note"] == "a b"


@pytest.mark.parametrize("page_bytes", [1, 100_000, 1 << 24])
def test_size_limit_applies_per_record_within_a_gzip_stream(monkeypatch, page_bytes):
    monkeypatch.setattr(warc_records, "_PAGE_BYTES", page_bytes, raising=False)
    payloads = [random.Random(seed).randbytes(1_500) for seed in range(300)]
    records = [plain(record_id, payload) for record_id, payload in enumerate(payloads)]
    compressed = gzip.compress(b"".join(records))
    entries = read_warc_entries(compressed, max_bytes=2_000)
    assert [entry.payload for entry in entries] == payloads
    assert {entry[:2] for entry in entries} == {(0, len(compressed))}

    records[100] = plain(100, random.Random(0).randbytes(90_000))
    content = b"junk" + gzip.compress(b"".join(records)) + member(300)
    expected = ["no_version_line", *range(100), "oversized", *range(101, 301)]
    assert outline(content, max_bytes=2_000) == expected


def make_pages_df(spark, rows):
    df = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    return with_conflicting_columns(df.coalesce(2))


def test_pages_round_trip_and_duplicates_refer_to_max_page_id(spark, tmp_path):
    tricky_html = "é\r\n\r\nWARC/1.1\r\n\0"
    long_html = "x" * 6_000_000
    rows = [
        (1, "http://a/é b\r\nPage-ID: 9", tricky_html),
        (2, None, tricky_html),
        (None, "c", tricky_html),
    ]
    rows += [
        (3, "d", None),
        (4, "e", ""),
        (5, "f", long_html),
        *[(6, "g", "twice")] * 2,
    ]
    archives = warc.write_archives(make_pages_df(spark, rows), tmp_path / "crawl 1")
    entries = warc.read_archives(archives.union(archives))
    assert warc.get_quarantined_ranges(entries).isEmpty()

    def make_index_row(page_id, html, refers_to=None):
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        record_type = "revisit" if refers_to else "response"
        return page_id, len(html.encode()), digest, record_type, refers_to

    assert sorted_rows(warc.index_pages(entries)) == [
        make_index_row(None, tricky_html, 2),
        make_index_row(1, tricky_html, 2),
        make_index_row(2, tricky_html),
        make_index_row(3, "", 4),
        make_index_row(4, ""),
        make_index_row(5, long_html),
        *[make_index_row(6, "twice")] * 2,
    ]
    payloads = {bytes(row.payload).decode() for row in entries.collect()}
    assert payloads == {tricky_html, "", long_html, "twice"}
    archive_paths = sorted((tmp_path / "crawl 1").iterdir())
    assert [gzip.decompress(path.read_bytes())[:10] for path in archive_paths] == [
        b"WARC/1.1\r\n"
    ] * 2


def test_small_payloads_are_not_deduplicated_and_empty_input_writes_no_files(
    spark, tmp_path
):
    pages = make_pages_df(
        spark, [(i, "u", html) for i, html in enumerate(["ab", "ab", "abc", "abc"])]
    )
    entries = warc.read_archives(
        warc.write_archives(pages, tmp_path / "a", min_revisit_bytes=3)
    )
    assert sorted_rows(warc.index_pages(entries), "page_id", "refers_to") == [
        (0, None),
        (1, None),
        (2, 3),
        (3, None),
    ]
    empty_df = warc.write_archives(pages.limit(0), tmp_path / "b")
    assert warc.index_pages(warc.read_archives(empty_df)).isEmpty()
    assert not (tmp_path / "b").exists()


def test_corrupt_byte_ranges_are_quarantined(spark, tmp_path):
    (tmp_path / "torn.warc.gz").write_bytes(
        member(1) + b"junk" + member(2) + member(3)[:20]
    )
    (tmp_path / "empty.warc").touch()
    paths = spark.createDataFrame([*map(str, tmp_path.iterdir()), None], "string").toDF(
        "path"
    )
    entries = warc.read_archives(paths)
    assert sorted_rows(
        warc.get_quarantined_ranges(entries), "offset", "length", "damage"
    ) == [
        (len(member(1)), 4, "no_version_line"),
        (len(member(1) + member(2)) + 4, 20, "cut_off"),
    ]
    assert entries.where("headers IS NOT NULL").count() == 2


def test_task_retry_writes_one_complete_archive(spark, tmp_path, monkeypatch):
    failure_marker = tmp_path / "died"
    original_record = warc._record

    def fail_once(**page):
        if page["page_id"] == 5 and not failure_marker.exists():
            failure_marker.touch()
            raise RuntimeError("the executor is lost")
        return original_record(**page)

    monkeypatch.setattr(warc, "_record", fail_once)
    pages = make_pages_df(spark, [(i, "u", str(i)) for i in range(9)]).coalesce(1)
    assert (
        warc.read_archives(warc.write_archives(pages, tmp_path / "crawl")).count() == 9
    )
    assert failure_marker.exists()
    assert len(list((tmp_path / "crawl").iterdir())) == 1


def test_read_back_ignores_default_size_limit_and_raises_on_unreadable_records(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(warc.read_archives, "__defaults__", (1_000,))
    pages = spark.sql("SELECT 1L AS page_id, '' AS url, repeat('x', 5000) AS html")
    quarantine_table = workspace.table("gaps")
    index = warc.archive_and_index(pages, workspace.location, quarantine_table)
    assert (
        sorted_rows(index, "page_id", "payload_bytes") == [(1, 5_000)]
        and quarantine_table.read().isEmpty()
    )

    monkeypatch.setattr(warc, "_MAX_WRITTEN_BYTES", 1_000)
    with pytest.raises(OSError, match="1 records could not be read back"):
        warc.archive_and_index(pages, workspace.location, quarantine_table)
    assert sorted_rows(quarantine_table.read(), "damage") == [("oversized",)]


def test_reference_reader_finds_every_archived_page(spark, tmp_path):
    rng = random.Random(26)
    texts = [random_text(rng, rng.randrange(40), "de") + "\r\n\r\n" for _ in range(20)]
    rows = [
        (page_id, f"http://a/{page_id}", rng.choice(texts)) for page_id in range(60)
    ]
    warc.write_archives(make_pages_df(spark, rows), tmp_path)

    records, bodies = [], {}
    for path in tmp_path.iterdir():
        with gzip.open(path) as stream:
            while stream.readline() == b"WARC/1.1\r\n":
                records.append(headers := parse_headers(stream))
                block = stream.read(int(headers["Content-Length"]))
                bodies[headers["WARC-Record-ID"]] = block.partition(b"\r\n\r\n")[
                    2
                ].decode()
                assert stream.read(4) == b"\r\n\r\n"
    for row, headers in zip(
        rows, sorted(records, key=lambda r: int(r["Page-ID"])), strict=True
    ):
        body = bodies[headers["WARC-Refers-To"] or headers["WARC-Record-ID"]]
        assert (int(headers["Page-ID"]), headers["WARC-Target-URI"], body) == row
