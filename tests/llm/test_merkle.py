"""Test Merkle trees against a reference implementation, and their use in locating edits."""

import hashlib
import random
import re

import pytest

from scenecat.llm.merkle import tree_similarity, locate_edits, with_merkle_trees
from tests.builders import sorted_rows
from tests.llm.corpus import with_conflicting_columns, documents, random_text


def reference_merkle_root(text):
    def digest(level, parts):
        return hashlib.sha256(f"{level}:{''.join(parts)}".encode()).hexdigest()

    sections, current_section = [], []
    for line in filter(None, re.findall(r"[^\n]*[\r\n]*", text)):
        sentences = filter(None, re.findall(r"[^.!?]*[.!?]*\s*", line, re.ASCII))
        current_section.append(
            digest("paragraph", (digest("sentence", s) for s in sentences))
        )
        if current_section[-1][0] in "01" or line.endswith(("\n\n", "\n\r\n")):
            sections.append(current_section)
            current_section = []
    return digest(
        "document", (digest("section", s) for s in [*sections, current_section] if s)
    )


def random_article(rng, num_paragraphs):
    return "".join(
        " ".join(f"{random_text(rng, 6)}." for _ in range(3))
        + rng.choice(["\n"] * 9 + ["\n\n"])
        for _ in range(num_paragraphs)
    )


def build_tree_pairs(spark, rows):
    pairs_df = spark.createDataFrame(
        rows, "doc_id bigint, first string, second string"
    ).coalesce(1)
    return with_merkle_trees(
        with_conflicting_columns(pairs_df), tree="first", other="second"
    )


def test_root_hashes_match_reference_and_differ_for_distinct_texts(spark):
    rng = random.Random(34)
    texts = [
        "",
        " ",
        "\n",
        "\n\n",
        "a",
        "a\n",
        "a.b",
        "a. b",
        "a\nb",
        "a\r\n\r\nb",
        "😀!? é",
    ]
    texts += [
        "...",
        random_article(rng, 40),
        random_article(rng, 10_000),
        "x" * 1_000_000,
    ]
    rows = [*enumerate(texts), (20, None), (21, "a"), (21, "a")]
    trees_df = with_merkle_trees(documents(spark, rows), tree="text")
    actual = sorted_rows(trees_df, "doc_id", "tree.digest", "tree.size")
    assert actual == [
        (i, reference_merkle_root(text or ""), len(text or "")) for i, text in rows
    ]
    assert len({digest for _, digest, _ in actual}) == len(texts)


def test_similarity_is_fraction_of_text_in_shared_sentences(spark, capsys):
    cases = {
        (None, ""): 1,
        ("one. two.", "one. two."): 1,
        ("one. two.", "one. three."): 2 * 5 / (10 + 12),
        ("a. b. ", "b. a. "): 2 * 6 / (7 + 7),
        ("a. a. a. ", "a. "): 2 * 3 / (4 + 4),
        ("one.", "two."): 0,
        ("one.", None): 0,
    }
    pairs_df = build_tree_pairs(spark, [(i, *pair) for i, pair in enumerate(cases)])
    result_df = pairs_df.select(
        "doc_id", tree_similarity("tree", "other").alias("near")
    )
    assert [similarity for _, similarity in sorted_rows(result_df)] == pytest.approx(
        list(cases.values())
    )
    result_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_locate_edits_returns_deepest_differing_nodes_for_each_edit_type(spark):
    article = random_article(random.Random(35), 300)
    start = article.index(". ", 9_000) + 2
    stop = re.compile(r"\.\s+").search(article, start).end()
    rows = [
        (1, article, f"{article[:start]}😀 {article[start:]}"),
        (2, article, article),
        (3, None, ""),
    ]
    rows += [
        (4, "a. b. c. ", "a. c. "),
        (5, "a\n\nb\n\n", "b\n\na\n\n"),
        (6, "a. ", "a. a. "),
    ]
    rows += [(None, "x. y", "x. z"), (None, "x. y", "x. z"), (None, None, "y")]
    pairs_df = build_tree_pairs(spark, rows)
    assert sorted_rows(locate_edits(pairs_df, "tree", "other")) == [
        (None, "after", "sentence", 0, 1),
        (None, "after", "sentence", 3, 4),
        (None, "before", "document", 0, 0),
        (None, "before", "sentence", 3, 4),
        (1, "after", "sentence", start, stop + 2),
        (1, "before", "sentence", start, stop),
        (4, "after", "paragraph", 0, 6),
        (4, "before", "sentence", 3, 6),
        (5, "after", "document", 0, 6),
        (5, "before", "document", 0, 6),
        (6, "after", "sentence", 3, 6),
        (6, "before", "paragraph", 0, 3),
    ]
    assert locate_edits(pairs_df.limit(0), "tree", "other").isEmpty()
