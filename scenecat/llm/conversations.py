"""Repair conversation structure with minimum-cost edits and report the faults found.

Conversations are processed in bounded-length segments (the ``stretch`` column); nearly all fit in
one. For longer ones, each segment is summarised by its state-to-state transition costs, and the
summaries are tree-aggregated up to a single root. The divide-and-conquer search that later runs
within each segment then descends this tree to determine the states at the segment boundaries. Turn
text is never sent to Python workers.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    right,
    row_number,
    rtrim,
    sha2,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from scenecat.llm.hirschberg import Move, find_best_path, summarise
from scenecat.llm.turn_edits import END, MOVES, START, UNUSABLE, decode_edit_path
from scenecat.operators.ranking import number_rows
from scenecat.operators.skew import split_skewed_groups, with_group_stats
from scenecat.session import materialize

FAULT_TYPES = ("blank", "duplicate", "truncated")

# Per-segment counts that can be summed to get conversation totals.
COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_MOVES_TYPE = "array<struct<source: int, target: int, cost: bigint, order: int>>"
_REPAIR_SCHEMA = "cost bigint, audit string, turns array<struct<edit: string, place: int, role: string>>"
_SEGMENT_KEYS = ["conversation", "stretch"]


def repair_conversations(turns_df: DataFrame, segment_size: int = 1_024) -> DataFrame:
    """Repair rows of ``conv_id``, ``turn``, ``role`` and ``text``, returning one row per segment.

    ``stretch`` is the zero-based segment index and ``stretches`` is the conversation's segment
    count. ``turns`` holds the repaired turns, each with its original ``turn`` and its ``edit``, and
    ``audit`` concatenates the initials of all edits. Ties in cost are broken by the
    lexicographically smallest audit, regardless of ``segment_size``.

    ``COUNT_COLUMNS`` report missing turn numbers; turns whose first fault is being blank, repeating
    an earlier role and text, or not ending in ``.``, ``!`` or ``?``; invalid role transitions
    between adjacent turns; and the total edit cost.

    Turns are ordered by number (nulls first), then by role and text. A null role or text is treated
    as empty, and null ids form one conversation. Repeated rows count as duplicates. Text is never
    modified, other columns are ignored, and empty input produces empty output.
    """
    if segment_size < 2:
        raise ValueError("a stretch must hold at least two turns")
    normalized_df = turns_df.selectExpr(
        "struct(conv_id) AS conversation",
        "bigint(turn) AS turn",
        "coalesce(string(role), '') AS role",
        "coalesce(string(text), '') AS text",
    )
    short_df, long_df = split_skewed_groups(
        normalized_df, ["conversation"], segment_size
    )
    segments_df = _group_conversations(short_df)
    if long_df is not None:
        split_df = materialize(
            _split_conversations(long_df.select(normalized_df.columns), segment_size)
        )
        segments_df = segments_df.unionByName(
            split_df.join(_find_boundary_states(split_df, segment_size), _SEGMENT_KEYS)
        )
    repair = _memoized_udf(_repair_segment, _REPAIR_SCHEMA)("kinds", "source", "target")
    return _build_report(segments_df.withColumn("repair", repair))


def explode_repaired_turns(repaired_df: DataFrame) -> DataFrame:
    """Explode the output of ``repair_conversations`` into one row per turn.

    Sort by ``stretch`` and ``place`` to recover the turn order.
    """
    turns_df = repaired_df.select(
        "conv_id", "stretch", posexplode("turns").alias("place", "repaired")
    )
    return turns_df.select("conv_id", "stretch", "place", "repaired.*")


def _group_conversations(turns_df: DataFrame) -> DataFrame:
    duplicate_window = Window.partitionBy("conversation", "role", "text").orderBy(
        "turn"
    )
    flagged_df = turns_df.repartition("conversation").withColumn(
        "seen", row_number().over(duplicate_window) > 1
    )
    segments_df = (
        flagged_df.groupBy("conversation")
        .agg(_collect_ordered_turns())
        .selectExpr(
            "*",
            "0L AS stretch",
            "1L AS stretches",
            "cast(NULL AS struct<turn: bigint, role: string>) AS before",
            f"{START} AS source",
            f"{START} AS target",
        )
    )
    return segments_df.withColumn("kinds", _encode_turn_kinds())


def _split_conversations(turns_df: DataFrame, segment_size: int) -> DataFrame:
    """Split into segments of up to ``segment_size`` turns, with the preceding turn in ``before``."""
    # A materialized unique id breaks ties, so even identical rows can be spread across many tasks.
    turns_df = materialize(turns_df.withColumn("serial", monotonically_increasing_id()))
    numbered_df = number_rows(
        turns_df, ["conversation"], ["turn", "role", "text", "serial"]
    )
    flagged_df = with_group_stats(
        numbered_df.withColumn("digest", sha2("text", 256)),
        ["conversation", "role", "digest"],
        first_position=F.min("position"),
    ).selectExpr(
        "*",
        "position > first_position AS seen",
        f"position DIV {segment_size} AS stretch",
        f"(group_rows - 1) DIV {segment_size} + 1 AS stretches",
    )
    prev_turns_df = numbered_df.where(
        f"position % {segment_size} = {segment_size - 1}"
    ).selectExpr(
        "conversation",
        f"position DIV {segment_size} + 1 AS stretch",
        "struct(turn, role) AS before",
    )
    segments_df = flagged_df.groupBy(*_SEGMENT_KEYS, "stretches").agg(
        _collect_ordered_turns()
    )
    return segments_df.join(prev_turns_df, _SEGMENT_KEYS, "left").withColumn(
        "kinds", _encode_turn_kinds()
    )


def _collect_ordered_turns() -> Column:
    """Aggregate a segment's turns into the sorted array ``given``, each with its first ``fault``."""
    last_char = right(rtrim("text", lit(_WHITE_SPACE)), lit(1))
    fault = (
        when(last_char == "", "blank")
        .when(col("seen"), "duplicate")
        .when(~last_char.isin(*".!?"), "truncated")
    )
    turn = struct("turn", "role", "text", "seen", fault.alias("fault"))
    return sort_array(collect_list(turn)).alias("given")


def _encode_turn_kinds() -> Column:
    role_code_sql = "if(left(t.role, 1) IN ('s', 'u', 'a'), left(t.role, 1), 'o')"
    kind_sql = f"""CASE WHEN t.fault IS NULL THEN {role_code_sql}
        WHEN t.fault = 'truncated' THEN upper({role_code_sql}) ELSE '{UNUSABLE}' END"""
    end_marker_sql = f"if(stretch + 1 = stretches, '{END}', '')"
    return expr(
        f"array_join(transform(given, t -> {kind_sql}), '') || {end_marker_sql}"
    )


def _find_boundary_states(segments_df: DataFrame, fan_out: int) -> DataFrame:
    """Find each segment's entry (``source``) and exit (``target``) state in the optimal repair."""
    summary = _memoized_udf(
        lambda kinds: summarise(_moves_for_kinds(kinds)), _MOVES_TYPE
    )("kinds")
    nodes_df = segments_df.select(*_SEGMENT_KEYS, summary.alias("moves"))
    levels = []
    width = segments_df.agg(F.max("stretches")).first()[0]
    while width > 1:
        children = sort_array(collect_list(struct("stretch", "moves")))["moves"]
        parents_df = nodes_df.groupBy(
            "conversation", expr(f"stretch DIV {fan_out}")
        ).agg(children)
        levels.append(materialize(parents_df.toDF(*_SEGMENT_KEYS, "children")))
        nodes_df = levels[-1].withColumn(
            "moves", _memoized_udf(summarise, _MOVES_TYPE)("children")
        )
        width = -(-width // fan_out)

    states_df = nodes_df.selectExpr(
        *_SEGMENT_KEYS, f"{START} AS source", f"{START} AS target"
    )
    best_path_udf = _memoized_udf(
        lambda *args: list(find_best_path(*args)), _MOVES_TYPE
    )
    for level_df in reversed(levels):
        moves = posexplode(best_path_udf("children", "source", "target")).alias(
            "child", "move"
        )
        states_df = (
            level_df.join(states_df, _SEGMENT_KEYS)
            .select(*_SEGMENT_KEYS, moves)
            .selectExpr(
                "conversation",
                f"stretch * {fan_out} + child AS stretch",
                "move.source",
                "move.target",
            )
        )
    return materialize(states_df)


def _moves_for_kinds(kinds: str) -> list[list[Move]]:
    return [MOVES[kind] for kind in kinds]


def _repair_segment(
    kinds: str, source: int, target: int
) -> tuple[int, str, list[tuple]]:
    path = list(find_best_path(_moves_for_kinds(kinds), source, target))
    audit = "".join(move.order for move in path)
    return sum(move.cost for move in path), audit, decode_edit_path(path)


def _memoized_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that evaluates each distinct row once per batch.

    Most conversations share the same structure, so inputs repeat often.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def to_hashable(value: object) -> object:
        if isinstance(value, dict):
            return Move(**value)
        return tuple(map(to_hashable, value)) if isinstance(value, list) else value

    def evaluate_batch(*columns: pa.Array) -> pa.Array:
        row_to_index = {}
        rows = zip(*(map(to_hashable, column.to_pylist()) for column in columns))
        indices = [row_to_index.setdefault(row, len(row_to_index)) for row in rows]
        return pa.array([func(*row) for row in row_to_index], arrow_type).take(indices)

    return arrow_udf(evaluate_batch, return_type)


def _build_report(segments_df: DataFrame) -> DataFrame:
    def sum_adjacent_sql(field: str, term_sql: str) -> str:
        """Build SQL to sum a term of the previous (``last``) and current (``own``) turn's values.

        The sum is null on overflow.
        """
        lagged_sql = f"array_prepend(given.{field}, before.{field})"
        terms_sql = f"zip_with({lagged_sql}, given.{field}, (last, own) -> {term_sql})"
        return f"aggregate({terms_sql}, 0L, (total, term) -> try_add(total, term))"

    gap_sql = "if(last < own, try_subtract(own, last + 1), 0L)"
    invalid_transition_sql = (
        "if(left(last, 1) || left(own, 1) NOT IN ('su', 'ua', 'au'), 1L, 0L)"
    )
    return segments_df.selectExpr(
        "conversation.conv_id",
        "stretch",
        "stretches",
        f"{sum_adjacent_sql('turn', gap_sql)} AS gaps",
        *(
            f"bigint(size(filter(given.fault, f -> f = '{name}'))) AS {name}"
            for name in FAULT_TYPES
        ),
        f"{sum_adjacent_sql('role', invalid_transition_sql)} AS illegal",
        "repair.cost",
        "repair.audit",
        """transform(repair.turns, t -> struct(
            get(given, t.place).turn AS turn,
            coalesce(t.role, get(given, t.place).role) AS role,
            coalesce(get(given, t.place).text, '') AS text,
            t.edit AS edit)) AS turns""",
    )
