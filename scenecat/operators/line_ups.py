"""Apply the two ``dedup`` rules to search hits that have no footprint column.

The baseline rule needs only names. The footprint rule applies only where a search still has several
versions of a scene; these form a *candidate set* (``line_up``). Searches over the same area mostly
share candidate sets, so each distinct set is evaluated once. A Bloom filter on the candidates
selects their footprints in a second catalog scan, and other footprints are dropped at the scan.

Both rules use only the key columns of the hits. The other columns are shuffled only for hits that a
second filter marks as possible duplicates. Every table here scales with the number of hits, so no
step relies on a broadcast.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, xxhash64

from scenecat.functions.evaluation import once
from scenecat.operators import dedup, skew
from scenecat.operators.covering import find_covers_by_join, find_covers_by_window
from scenecat.operators.runtime_filter import build_bloom_filter, split_by_keys
from scenecat.session import materialize, run_concurrently, repartition_across_cores

_GROUP_KEY = ["search_id", "scene_key"]
_CANDIDATE_KEY = ["line_up", "source_pos"]
_HIT_KEY = ["search_id", "source_pos"]


def flag_duplicates_by_candidate_set(hits: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``superseded_by``, ``covered_by`` and ``kept``, as in ``dedup.flag_duplicate_versions``.

    ``hits`` must be materialized and include each search's ``filter_baseline`` and ``filter_date``.
    Hits with a null ``scene_key`` are kept. ``products`` provides the ``name`` and ``footprint``
    for each ``source_pos``.
    """
    competing_hits = materialize(_find_competing_hits(hits))
    candidate_hits = competing_hits.where("line_up IS NOT NULL")
    candidate_filter, max_set_size = run_concurrently(
        hits.sparkSession,
        lambda: build_bloom_filter(candidate_hits.select("source_pos")),
        lambda: candidate_hits.agg(F.max("entrants")).first()[0] or 0,
    )
    candidates = candidate_hits.select(*_CANDIDATE_KEY, "entrants").distinct()
    footprints = products.where(candidate_filter).select(
        "source_pos", "name", "footprint"
    )
    covered_candidates = _losers(
        skew.lookup(candidates, footprints, ["source_pos"]), max_set_size
    )

    superseded = competing_hits.where("superseded_by IS NOT NULL").select(
        *_HIT_KEY, "superseded_by"
    )
    covered = skew.lookup(candidate_hits, covered_candidates, _CANDIDATE_KEY).select(
        *_HIT_KEY, "covered_by"
    )
    duplicates = materialize(
        superseded.unionByName(covered, allowMissingColumns=True).distinct()
    )
    possible_duplicates, non_duplicates = split_by_keys(
        hits, duplicates.select(*_HIT_KEY)
    )
    flagged = skew.lookup(possible_duplicates, duplicates, _HIT_KEY, "left")
    return flagged.unionByName(non_duplicates, allowMissingColumns=True).selectExpr(
        *hits.columns,
        "superseded_by",
        "covered_by",
        "superseded_by IS NULL AND covered_by IS NULL AS kept",
    )


def _find_competing_hits(hits: DataFrame) -> DataFrame:
    """Return the keys of hits that are ``superseded_by`` another or belong to a candidate set."""
    versions = hits.where(
        "scene_key IS NOT NULL AND (filter_baseline OR filter_date)"
    ).select(*_GROUP_KEY, "source_pos", "baseline", "filter_baseline", "filter_date")
    flagged = _with_scene_stats(versions).selectExpr(
        "*",
        "filter_baseline AND oldest < last.baseline AS reduced",
        "filter_date AND versions > 1 AND NOT reduced AS contested",
    )
    return flagged.where(
        "contested OR (reduced AND source_pos != last.source_pos)"
    ).selectExpr(
        *_HIT_KEY,
        "if(reduced, last.source_pos, NULL) AS superseded_by",
        "if(contested, concat(hex(half_0), ':', hex(half_1)), NULL) AS line_up",
        "if(contested, versions, 0) AS entrants",
    )


def _with_scene_stats(versions: DataFrame) -> DataFrame:
    """Add the per-search, per-scene statistics for the rules, in one shuffle unless skewed.

    A candidate set is identified by a 128-bit hash of its members. The hash is order-independent,
    so it can be partially aggregated before the shuffle for skewed scenes.
    """
    stats = {
        "versions": count("*"),
        "oldest": F.min("baseline"),
        "last": F.max(struct("baseline", "source_pos")),
        **{
            f"half_{half}": expr(f"bit_xor(xxhash64({half}, source_pos))")
            for half in (0, 1)
        },
    }
    # Group sizes are counted by key hash. At worst, a collision makes a scene look skewed.
    hashed = versions.withColumn("_scene", xxhash64(*_GROUP_KEY))
    non_skewed, skewed = skew.split_skewed_groups(
        hashed, ["_scene"], dedup.MAX_WINDOW_ROWS
    )
    scene_window = Window.partitionBy(*_GROUP_KEY)
    with_stats = non_skewed.withColumns(
        {name: stat.over(scene_window) for name, stat in stats.items()}
    )
    if skewed is None:
        return with_stats
    skewed = skew.with_group_stats(skewed, _GROUP_KEY, **stats)
    return with_stats.union(skewed.select(with_stats.columns))


def _losers(entrants: DataFrame, most_entrants: int) -> DataFrame:
    """Return the candidates that are ``covered_by`` another member of their candidate set."""
    cover_args = ["line_up"], "footprint", dedup.MIN_OVERLAP
    is_skewed = col("entrants") > dedup.MAX_WINDOW_ROWS
    flagged = find_covers_by_window(
        repartition_across_cores(entrants.where(~is_skewed), "line_up"), *cover_args
    )
    if most_entrants > dedup.MAX_WINDOW_ROWS:
        flagged = flagged.union(
            find_covers_by_join(materialize(entrants.where(is_skewed)), *cover_args)
        )
    covers = flagged.select(
        *_CANDIDATE_KEY, once(col("covered_by")).alias("covered_by")
    )
    return covers.where("covered_by IS NOT NULL")
