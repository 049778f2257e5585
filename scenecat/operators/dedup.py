"""Deduplicate the versions of each Sentinel-2 scene by processing baseline and footprint.

Baseline rule
    A scene with several processing baselines keeps one row: highest baseline, then last listed.
    A scene with a single baseline keeps all its rows.

Footprint rule
    Versions are ranked by area (descending), name and listing order. A version is dropped if a
    higher-ranked one, dropped or not, covers at least ``MIN_OVERLAP`` of it. Versions without a
    valid footprint are kept and never cause another version to be dropped.

Nearly all scenes have only a few versions, so both rules are applied in a single shuffle. Skewed
scenes with more than ``MAX_WINDOW_ROWS`` versions use distributed joins that give the same result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, when

from scenecat.operators import catalog, skew
from scenecat.operators.covering import find_covers_by_join, find_covers_by_window
from scenecat.session import materialize, repartition_across_cores

MIN_OVERLAP = 0.95
MAX_WINDOW_ROWS = 128


def keep_latest_baseline(versions: DataFrame) -> DataFrame:
    """Return the versions retained by the baseline rule."""
    with_stats = skew.with_group_stats(versions, ["scene_key"], **_baseline_stats())
    return with_stats.where(_superseded_by().isNull()).select(*versions.columns)


def flag_duplicate_versions(
    versions: DataFrame,
    by_baseline: bool = True,
    by_footprint: bool = True,
    min_overlap: float = MIN_OVERLAP,
) -> DataFrame:
    """Apply the baseline rule and then the footprint rule, recording why each row is dropped.

    Adds a ``kept`` flag, plus ``superseded_by`` and ``covered_by``, each the ``source_pos`` of the
    row that takes precedence. This deduplicates a whole catalog; ``line_ups`` does so per search.
    """
    keys = ["scene_key"]
    output_columns = [*versions.columns, "superseded_by", "covered_by"]

    def apply_baseline_rule(with_stats: DataFrame) -> DataFrame:
        """Add ``superseded_by`` and ``_contested``, the footprint of rows that may be duplicates.

        ``_contested`` is null for all other rows, so their footprints are never parsed.
        """
        resolved_by_baseline = lit(by_baseline) & expr("_oldest < _newest.baseline")
        needs_footprint_check = (
            lit(by_footprint) & (col("_versions") > 1) & ~resolved_by_baseline
        )
        return with_stats.select(
            *versions.columns,
            when(resolved_by_baseline, _superseded_by()).alias("superseded_by"),
            when(needs_footprint_check, col("footprint")).alias("_contested"),
        )

    non_skewed, skewed = skew.split_skewed_groups(versions, keys, MAX_WINDOW_ROWS)
    stats = {
        name: stat.over(Window.partitionBy(*keys))
        for name, stat in _baseline_stats().items()
    }
    non_skewed = apply_baseline_rule(
        repartition_across_cores(non_skewed, *keys).withColumns(stats)
    )
    flagged = find_covers_by_window(non_skewed, keys, "_contested", min_overlap).select(
        output_columns
    )
    if skewed is not None:
        skewed = apply_baseline_rule(
            skew.with_group_stats(skewed, keys, **_baseline_stats())
        )
        skewed = find_covers_by_join(
            materialize(skewed), keys, "_contested", min_overlap
        )
        flagged = flagged.union(skewed.select(output_columns))
    return flagged.withColumn(
        "kept", expr("superseded_by IS NULL AND covered_by IS NULL")
    )


def classify_products(products: DataFrame) -> DataFrame:
    """Return all Sentinel-2 rows with their ``scene_key`` and deduplication status (``verdict``).

    ``beaten_by`` is the ``source_pos`` of the row that supersedes or covers this one, if any.
    """
    classified = flag_duplicate_versions(catalog.s2_versions(products)).selectExpr(
        *products.columns,
        "scene_key",
        """CASE WHEN kept THEN 'kept' WHEN superseded_by IS NULL THEN 'redundant'
                ELSE 'superseded' END AS verdict""",
        "coalesce(superseded_by, covered_by) AS beaten_by",
    )
    malformed = catalog.malformed_names(catalog.s2_products(products))
    return classified.unionByName(
        malformed.withColumn("verdict", lit("malformed")), allowMissingColumns=True
    )


def _baseline_stats() -> dict[str, Column]:
    return {
        "_versions": count("*"),
        "_oldest": F.min("baseline"),
        "_newest": F.max(struct("baseline", "source_pos")),
    }


def _superseded_by() -> Column:
    return expr(
        "if(_oldest < _newest.baseline, nullif(_newest.source_pos, source_pos), NULL)"
    )
