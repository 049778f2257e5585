"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import random
import re
import string

import numpy as np
import pytest
from pyspark.sql.functions import lit

from scenecat.llm.documents import in_fold, read_table
from scenecat.llm.pii import patterns
from scenecat.llm.pii.boosting import BoostedTrees, Examples
from scenecat.llm.pii.detector import PiiDetector
from scenecat.llm.pii.spans import mask_spans, matches
from scenecat.llm.pii.starter import (
    inject_synthetic_examples,
    generate_synthetic_examples,
)
from tests.builders import sorted_rows
from tests.llm.corpus import documents

ANNOTATED_SCHEMA = (
    "text string, spans array<struct<start: int, stop: int, kind: string>>"
)


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_terms = (
        sum(divmod(d * (1 + n % 2), 10))
        for n, d in enumerate(reversed(extract_digits(text)))
    )
    return 13 <= len(extract_digits(text)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


@pytest.fixture(scope="module")
def detector(spark):
    return PiiDetector.fit(generate_synthetic_examples(spark))


def detect_spans(spark, detector, texts):
    spans_df = documents(spark, enumerate(texts)).select(
        "doc_id", detector.spans().alias("spans")
    )
    return [row.spans for row in sorted(spans_df.collect())]


def test_strict_spans_match_reference_regexes(spark, detector):
    rng = random.Random(16)
    fragments = [
        *"a7 -.@+_(😀\n",
        "x@y.zz",
        "1.2.3.4",
        "256",
        "0255",
        "4111 1111 1111 1111",
    ]
    fragments += ["+1 (555) 010-0199", "4222222222222"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(600)]
    texts += ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "999.1.1.1.1", "00000000000001.2.3.4"]
    for text, spans in zip(texts, detect_spans(spark, detector, texts)):
        assert [span[:3] for span in spans if span.strict] == sorted(
            (*match.span(), kind)
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ), text


def test_model_redacts_pii_missed_by_rules_and_ignores_hard_negatives(spark, detector):
    expected_redactions = {
        "Write to jo.doe [at] mailhost [dot] org soon": "Write to [EMAIL] soon",
        "ping ann at example dot com.": "ping [EMAIL].",
        "é😀 ann@example.com, bob(at)example.net": "é😀 [EMAIL], [EMAIL]",
        "Reach us on (415) 555-0142 today": "Reach us on [PHONE] today",
        "Phone: 4155550142": "Phone: [PHONE]",
        "card 4111 1111 1111 1111 12/27": "card [CARD] 12/27",
        "+1 (415) 555-0142 4111111111111111": "[PHONE] [CARD]",
        "seen from 203[.]0[.]113[.]7 and 2001:db8::ff00:42": "seen from [IP] and [IP]",
    }
    non_pii_texts = [
        "Invoice: 4155550142",
        "We met at noon.Then we left",
        "On 2024-03-15 at 12:30:45 it cost 1 250 000",
        "From 1999-2004, ISBN 978-3-16-148410-0",
        "serial 4111111111111112 at 1700000000005",
        "",
        None,
    ]
    docs = documents(spark, enumerate([*expected_redactions, *non_pii_texts]))
    redacted = detector.redact(docs.withColumn("spans", lit("old")))
    assert sorted_rows(redacted, "doc_id", "text") == list(
        enumerate([*expected_redactions.values(), *non_pii_texts])
    )


def test_long_inputs_and_many_matches_do_not_overflow_or_hang(spark, detector):
    texts = [
        "1" * 200_000,
        "1 " * 20_000,
        "a" * 500_000,
        "a@b" + ".c" * 50_000,
        "x@y.zz " * 5_000,
    ]
    assert not any(
        detect_spans(spark, detector, ["eyJ" * 100_000 + "=", "a=" * 100_000])
    )
    detected = detect_spans(spark, detector, texts)
    assert [sum(span.strict for span in spans) for spans in detected] == [
        0,
        0,
        0,
        1,
        5_000,
    ]
    assert detected[-1][-1].stop == len(texts[-1]) - 1


def test_redaction_is_row_wise_without_python_udfs_or_shuffle(spark, detector, capsys):
    docs = spark.sql(
        "FROM VALUES (NULL, 'a@b.cc'), (NULL, 'a@b.cc'), (1, NULL) t (doc_id, text)"
    )
    redacted = detector.redact(docs.coalesce(1))
    assert sorted_rows(redacted, "doc_id", "text") == [
        (None, "[EMAIL]"),
        (None, "[EMAIL]"),
        (1, None),
    ]
    redacted.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
    assert detector.redact(docs.limit(0)).isEmpty()


def test_only_strict_rules_apply_without_annotations(spark):
    untrained = PiiDetector.fit(
        spark.createDataFrame([(None, None), ("plain", None)], ANNOTATED_SCHEMA)
    )
    (spans,) = detect_spans(spark, untrained, ["a@b.cc or call (415) 555-0142"])
    assert [span.kind for span in spans] == ["email"]


def test_boosted_trees_are_calibrated_and_match_generated_sql(spark):
    features = np.array([(a, b) for a in range(4) for b in range(3)])
    positive_rates = np.array(
        [0.9 if a >= 2 and b == 1 else 0.05 + 0.1 * b for a, b in features]
    )
    examples = Examples(features, np.full(12, 1_000), np.round(1_000 * positive_rates))
    trees = BoostedTrees.fit(examples, examples)
    assert trees.probabilities(features) == pytest.approx(positive_rates, abs=0.02)
    features_df = spark.createDataFrame(features.tolist(), "array<int>").toDF("x")
    sql_probabilities = [
        row[0] for row in features_df.selectExpr(trees.sql("x")).collect()
    ]
    assert sql_probabilities == pytest.approx(trees.probabilities(features))


def test_mask_spans_handles_100k_spans(spark):
    spans_expr = "transform(sequence(0, 99999), n -> struct(4 * n + 1 start, 4 * n + 3 stop, 'ip' kind))"
    df = spark.sql(f"SELECT repeat('😀12 ', 100000) AS text, {spans_expr} AS spans")
    assert df.selectExpr(mask_spans("text", "spans")).first()[0] == "😀[IP] " * 100_000


def make_unseen_values(rng):
    """Return (prefix, value, kind) tuples in formats unseen in training; kind is None for non-PII."""

    def random_string(alphabet, size):
        return "".join(rng.choices(alphabet, k=size))

    def digits(size):
        return random_string("123456789", size)

    name, domain = (
        random_string(string.ascii_lowercase, rng.randrange(3, 9)) for _ in range(2)
    )
    key = digits(1) + random_string(string.ascii_letters + string.digits, 29)
    return [
        ("", f"{name} <at> {domain} <dot> io", "email"),
        ("", f"{name}-{digits(2)} (at) {domain} (dot) gov", "email"),
        ("", f"{digits(2)}{{.}}{digits(2)}{{.}}{digits(1)}{{.}}{digits(2)}", "ip"),
        ("", f"fd{digits(2)}:{digits(4)}:{digits(2)}::{digits(3)}", "ip"),
        ("mobile: ", f"0{digits(3)} {digits(3)} {digits(4)}", "phone"),
        ("fax ", f"0{digits(2)}-{digits(8)}", "phone"),
        ("visa ", ".".join(digits(4) for _ in range(4)), "card"),
        ("", f"glpat-{key}", "secret"),
        ("API_KEY='", random_string("0123456789ABCDEF", 48), "secret"),
        ("Authorization: Bearer ", key, "secret"),
        ("pwd=", f"{name.title()}${digits(3)}", "secret"),
        ("commit ", random_string("0123456789abcdef", 56), None),
        ("invoice ", f"{digits(3)}/{digits(6)}", None),
        ("", f"2021/0{digits(1)}/1{digits(1)}", None),
        ("", f"{name}-{domain}-annual-report-{digits(4)}", None),
    ]


def test_detects_unseen_formats_in_held_out_texts(spark, sample_dir, record_property):
    docs = read_table(spark, sample_dir, "documents")
    examples = generate_synthetic_examples(spark).union(
        inject_synthetic_examples(docs.where(~in_fold(0, 2)))
    )
    rng = random.Random(17)
    texts = []
    expected = set()
    for (text,) in docs.where(in_fold(0, 2)).orderBy("doc_id").select("text").collect():
        prefix, value, kind = rng.choice(make_unseen_values(rng))
        head = text[: text.rfind(" ", 0, rng.randrange(len(text) + 1)) + 1]
        text = f"{head}{prefix}{value} {text[len(head) :]}"
        existing_spans = [
            (*m.span(1), "secret") for m in re.finditer(r'(?i)token = "(\w{40})"', text)
        ]
        injected_spans = (
            [(len(head + prefix), len(head + prefix + value), kind)] if kind else []
        )
        expected |= {(len(texts), *span) for span in existing_spans + injected_spans}
        texts.append(text)
    detected = enumerate(detect_spans(spark, PiiDetector.fit(examples), texts))
    predicted = {
        (doc_id, *span[:3])
        for doc_id, spans in detected
        for span in spans
        if not span.strict
    }
    record_property(
        "right_added_wanted", (len(predicted & expected), len(predicted), len(expected))
    )
    assert len(predicted & expected) >= 0.9 * len(expected) > 300
    assert len(predicted & expected) >= 0.95 * len(predicted)


def test_injection_preserves_each_distinct_text(spark):
    texts = ["one two 😀 three", "", "alone"]
    docs = documents(spark, [*enumerate(texts), (7, texts[0]), (None, None)])
    injected = inject_synthetic_examples(docs).collect()
    surrounding_texts = [
        row.text[: row.reviewed.start] + row.text[row.reviewed.stop :]
        for row in injected
    ]
    assert sorted(map(str.split, surrounding_texts)) == sorted(map(str.split, texts))
    assert inject_synthetic_examples(docs.limit(0)).isEmpty()


def test_unreviewed_secrets_are_not_learned_as_negatives(spark):
    rng = random.Random(18)
    texts = [f'so token = "{rng.randbytes(20).hex()}" it is' for _ in range(2_000)]
    examples = generate_synthetic_examples(spark).union(
        inject_synthetic_examples(documents(spark, enumerate(texts)))
    )
    detected = detect_spans(spark, PiiDetector.fit(examples), texts[:100])
    assert (
        sum([span[:3] for span in spans] == [(12, 52, "secret")] for spans in detected)
        >= 95
    )


def test_prefilter_does_not_drop_spans(spark, monkeypatch):
    def build_spans_expr():
        return f"struct({patterns.strict_spans('text')}, {patterns.candidates('text')})"

    prefiltered_expr = build_spans_expr()
    monkeypatch.setattr(
        patterns, "matches", lambda text, pattern, _: matches(text, pattern, "")
    )
    texts_df = spark.createDataFrame(
        generate_synthetic_examples(spark, 1_500).select("text").toArrow()
    )
    assert (
        texts_df.selectExpr(
            f"count_if({prefiltered_expr} <=> {build_spans_expr()})"
        ).first()[0]
        == 1_500
    )
