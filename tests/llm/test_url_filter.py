"""Tests for URL classification and exact membership in the Bloom filter cascade."""

import random

from pyspark.sql.functions import array, explode

from scenecat.llm import url_filter
from scenecat.llm.url_filter import BloomCascade, classify_urls
from tests.builders import sorted_rows, values_of
from tests.llm.corpus import CONFLICTING_COLUMNS, with_conflicting_columns

RULE_SCHEMA = "host string, path string, verdict string"


def test_cascade_is_exact_despite_first_level_false_positives(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "_DEEPER_ERROR_RATE", 0.1)
    universe = spark.range(30_000, numPartitions=3).selectExpr("string(id) AS key")
    listed_keys = spark.range(0, 33_000, 61, 2).selectExpr("string(id) AS key")
    cascade = BloomCascade.build(listed_keys, universe)
    assert len(cascade.levels) >= 3
    members_df = universe.select(explode(cascade.members(array("key"))).alias("key"))
    assert values_of(members_df, "key") == sorted(map(str, range(0, 30_000, 61)))
    assert sum(level.words.nbytes for level in cascade.levels) < 2_000


def test_uses_longest_matching_rule_and_falls_back_to_blocklist(spark, capsys):
    rules = [
        *[("org", "/", "allow")] * 2,
        ("Example.org", "/en/1", "block"),
        ("a.tie", "/", "allow"),
        ("tie", "/xy", "block"),
        ("whole.net", None, "block"),
        (None, "/", "block"),
        ("net", "/", "maybe"),
    ]
    cases = {
        "https://WWW.Example.ORG/en/12?q=/#x": (
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
        "http://badexample.org/en/1": ("badexample.org", "/en/1", "org/", "allow"),
        "http://example.org?/en/1": ("example.org", "", None, "allow"),
        "http://spam.org/": ("spam.org", "/", "org/", "allow"),
        "http://m.spam.net/a": ("m.spam.net", "/a", None, "block"),
        "http://nospam.net/a": ("nospam.net", "/a", None, "allow"),
        "http://a.tie/xyz": ("a.tie", "/xyz", "tie/xy", "block"),
        "ftp://whole.net": ("whole.net", "", "whole.net", "block"),
        "x://É.org:80/b://c": ("É.org:80", "/b://c", None, "allow"),
        f"x://{'a.' * 50_000}org/": (f"{'a.' * 50_000}org", "/", "org/", "allow"),
        **dict.fromkeys(["example.org/en/1", "", None], ("", "", None, "allow")),
    }
    rows = [(url, "old") for url in [*cases, *cases]]
    classified_df = classify_urls(
        with_conflicting_columns(
            spark.createDataFrame(rows, "url string, verdict string")
        ),
        spark.createDataFrame(rules, RULE_SCHEMA),
        spark.createDataFrame(
            [("spam.net",), ("spam.org",), (None,), ("",)], "host string"
        ),
    )
    actual = sorted_rows(classified_df, "url", "host", "path", "rule", "verdict")
    assert len(actual) == len(rows)
    assert {url: tuple(rest) for url, *rest in actual} == cases
    assert set(CONFLICTING_COLUMNS) < set(classified_df.columns)
    classified_df.explain()
    assert "Join" not in capsys.readouterr().out


def test_empty_pages_return_no_rows_and_empty_rules_allow_all(spark):
    pages = spark.createDataFrame([("http://a.org/",)], "url string")
    rules = spark.createDataFrame([("org", "/", "block")], RULE_SCHEMA)
    assert classify_urls(pages.limit(0), rules).isEmpty()
    assert sorted_rows(classify_urls(pages, rules.limit(0)), "rule", "verdict") == [
        (None, "allow")
    ]


def test_verdicts_match_brute_force_reference(spark):
    rng = random.Random(25)

    def random_location(max_parts):
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_parts)))
        return host, "/" + "".join(rng.choices("x/", k=rng.randrange(max_parts)))

    locations = [random_location(4) for _ in range(300)]
    rules = {
        len("".join(loc)): (*loc, rng.choice(["allow", "block"]))
        for loc in map(random_location, [3] * 30)
    }
    rules = [rules[length] for length in sorted(rules, reverse=True)]

    def reference_classify(host, path):
        for rule_host, rule_path, verdict in rules:
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path):
                return host, path, rule_host + rule_path, verdict
        return host, path, None, "block" if f".{host}".endswith(".b") else "allow"

    classified_df = classify_urls(
        spark.createDataFrame(
            [(f"http://{h.upper()}{p}?x/",) for h, p in locations], "url string"
        ),
        spark.createDataFrame(rules, RULE_SCHEMA),
        spark.sql("SELECT 'b' AS host"),
    )
    expected = sorted(reference_classify(*loc) for loc in locations)
    assert sorted_rows(classified_df, "host", "path", "rule", "verdict") == expected
    assert len({row[2] for row in expected}) > 3
