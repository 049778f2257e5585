"""Fingerprint texts with Merkle trees: compare roots for equality and subtrees to locate edits.

A document is split into sections, sections into paragraphs, and paragraphs into sentences. Each
segment keeps its trailing whitespace, so concatenating the leaves reproduces the text. Every node
has the SHA-256 ``digest`` of its subtree and its ``size`` in code points. Uses only Spark SQL.

A paragraph is one line. A section ends at a blank line, and also after roughly every eighth
paragraph, selected by digest (content-defined chunking). Texts without blank lines therefore still
have sections, and an insertion leaves all other sections unchanged.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    flatten,
    get,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    row_number,
    sha2,
    struct,
    substring_index,
    transform,
    when,
)

from scenecat.functions.evaluation import ColumnOrName, as_column, once

LEVELS = ("document", "section", "paragraph", "sentence")

_PARAGRAPH_PATTERN = r"(?!\z)[^\n]*+[\r\n]*+"
_SENTENCE_PATTERN = r"(?!\z)[^.!?]*+[.!?]*+\s*+"
_BLANK_LINES = ("\n\n", "\n\r\n")

# A paragraph ends its section if its hex digest sorts before this value.
_SECTION_ENDING_DIGESTS = "2"


def merkle_tree(text: ColumnOrName) -> Column:
    """Build a text's Merkle tree and return the root struct: ``digest``, ``size``, ``children``.

    A null text is treated as empty and has a root with no children. Invalid UTF-8 is treated as the
    replacement character. Time and memory are linear in the text length; texts are never truncated.
    """

    def build_paragraph(line: Column) -> Column:
        return _branch_node(
            "paragraph",
            transform(_extract_matches(line, _SENTENCE_PATTERN), _leaf_node),
        )

    def build_sections(lines: Column) -> Column:
        return _let(
            transform(lines, build_paragraph),
            lambda nodes: _group_into_sections(lines, nodes),
        )

    valid_text = make_valid_utf8(coalesce(as_column(text).cast("string"), lit("")))
    return _branch_node(
        "document",
        _let(_extract_matches(valid_text, _PARAGRAPH_PATTERN), build_sections),
    )


def with_merkle_trees(df: DataFrame, **text_cols: ColumnOrName) -> DataFrame:
    """Add or replace a Merkle tree column per keyword, each evaluated only once even if reused."""
    for name, text in text_cols.items():
        df = df.withColumn(name, once(merkle_tree(text)))
    return df


def tree_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the size-weighted Dice similarity of two trees' distinct leaves, from 0 to 1.

    Each root counts as an extra leaf of size one, so only identical texts (including empty ones)
    score 1.
    """

    def get_fingerprints(root: Column) -> Column:
        leaves = flatten(flatten(root["children"]["children"])["children"])
        leaf_fingerprints = transform(
            leaves, lambda leaf: concat_ws(":", leaf["size"], leaf["digest"])
        )
        return array_union(leaf_fingerprints, array(concat(lit("1:"), root["digest"])))

    def sum_sizes(fingerprints: Column) -> Column:
        return _total(
            transform(fingerprints, lambda x: substring_index(x, ":", 1).cast("int"))
        )

    def dice_coefficient(a: Column, b: Column) -> Column:
        return 2.0 * sum_sizes(array_intersect(a, b)) / (sum_sizes(a) + sum_sizes(b))

    fingerprint_sets = array(
        get_fingerprints(as_column(left)), get_fingerprints(as_column(right))
    )
    return _let(fingerprint_sets, lambda pair: dice_coefficient(pair[0], pair[1]))


def locate_edits(
    pairs_df: DataFrame, before: ColumnOrName, after: ColumnOrName
) -> DataFrame:
    """Diff the two trees in each row and return the deepest differing nodes on each ``side``.

    Each result has the row's ``doc_id``, a ``level``, and a code point range [``start``, ``stop``).
    Results are sentences missing from the other side, and branches whose children were only removed
    or reordered. Only differing branches are expanded, and identical trees are never shuffled.

    Duplicate segments are matched in order of occurrence. Rows with the same id and trees are
    deduplicated; rows that share only an id, null or not, are compared separately. Empty input
    gives empty output.
    """
    trees_df = pairs_df.select(
        "doc_id", as_column(before).alias("old"), as_column(after).alias("new")
    )
    changed_df = trees_df.where("old.digest != new.digest").withColumn(
        "pair", expr("struct(doc_id, old.digest AS old, new.digest AS new)")
    )
    roots_df = changed_df.dropDuplicates(["pair"]).selectExpr(
        "pair", "stack(2, 'before', old, 'after', new) AS (side, node)"
    )
    spans_df = roots_df.selectExpr(
        "*", f"'{LEVELS[0]}' AS level", "0L AS start", "node.size AS stop"
    )
    for level in LEVELS[1:]:
        spans_df = _expand_unmatched_children(spans_df, level)
    return spans_df.select("pair.doc_id", "side", "level", "start", "stop")


def _expand_unmatched_children(spans_df: DataFrame, level: str) -> DataFrame:
    """Replace each ``node`` with its unmatched children, if it has any."""
    sibling_window = Window.partitionBy("pair", "side", "start")
    duplicate_window = Window.partitionBy("pair", "side", "child.digest").orderBy(
        "start", "place"
    )
    match_window = Window.partitionBy("pair", "child.digest", "copy")
    cumulative_size = F.sum("child.size").over(sibling_window.orderBy("place"))
    children_df = (
        spans_df.selectExpr("*", "posexplode_outer(node.children) AS (place, child)")
        .drop("node")
        .withColumn("child_stop", col("start") + cumulative_size)
        .withColumn("copy", row_number().over(duplicate_window))
        .withColumn("differs", count("child").over(match_window) == 1)
        .withColumn("opened", F.max("differs").over(sibling_window))
    )
    return children_df.where("if(opened, differs, coalesce(place, 0) = 0)").selectExpr(
        "pair",
        "side",
        "if(opened, child, NULL) AS node",
        f"if(opened, '{level}', level) AS level",
        "if(opened, child_stop - child.size, start) AS start",
        "if(opened, child_stop, stop) AS stop",
    )


def _group_into_sections(lines: Column, paragraphs: Column) -> Column:
    def get_section_stop(paragraph: Column, index: Column) -> Column:
        is_boundary = (index + 1 == F.size(lines)) | (
            paragraph["digest"] < _SECTION_ENDING_DIGESTS
        )
        for blank_line in _BLANK_LINES:
            is_boundary |= lines[index].endswith(blank_line)
        return when(is_boundary, index + 1)

    def split_at(stops: Column) -> Column:
        def build_section(stop: Column, index: Column) -> Column:
            start = coalesce(get(stops, index - 1), lit(0))
            return _branch_node("section", F.slice(paragraphs, start + 1, stop - start))

        return transform(stops, build_section)

    return _let(
        F.filter(
            transform(paragraphs, get_section_stop), lambda stop: stop.isNotNull()
        ),
        split_at,
    )


def _leaf_node(sentence: Column) -> Column:
    return struct(_digest("sentence", sentence), length(sentence).alias("size"))


def _branch_node(level: str, children: Column) -> Column:
    def build_node(child_nodes: Column) -> Column:
        digest = _digest(level, array_join(child_nodes["digest"], ""))
        return struct(
            digest,
            _total(child_nodes["size"]).alias("size"),
            child_nodes.alias("children"),
        )

    return _let(children, build_node)


def _digest(level: str, content: Column) -> Column:
    """Hash ``content`` prefixed with its level, so that a leaf cannot collide with a branch."""
    return sha2(concat(lit(f"{level}:"), content), 256).alias("digest")


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _total(sizes: Column) -> Column:
    return aggregate(sizes, lit(0).cast("bigint"), lambda acc, size: acc + size)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once (a let binding)."""
    return transform(array(value), body)[0]
