"""Read-only audits of archive contents. They recommend actions but never modify files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    max_by,
    struct,
)

from scenecat.functions import names
from scenecat.functions.evaluation import once
from scenecat.functions.predicates import size_or_null
from scenecat.missions import CDSE, M2M
from scenecat.operators import catalog, dedup
from scenecat.operators.orders import get_latest_urls
from scenecat.operators.runtime_filter import build_bloom_filter
from scenecat.operators.skew import lookup, many_to_many_join
from scenecat.session import materialize

# Columns that distinguish a damaged file from a later file with the same name.
DAMAGE_COLUMNS = ("old_bytes", "damaged_at")
_DAMAGE_COLUMN_EXPRS = (
    "size_bytes AS old_bytes",
    "unix_micros(modified_at) AS damaged_at",
)


def reconcile(
    inventory: DataFrame,
    products: DataFrame,
    scenes: DataFrame,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Classify each file as ``ok``, ``empty``, ``wrong_size``, ``misplaced`` or ``unknown``.

    ``carry`` may include ``size_verdict``, which is the verdict for cataloged paths and null
    otherwise. If a caller reads no other verdict, Spark prunes the misplaced-file join from the plan.
    """
    sentinel_entries = products.select(
        names.s2_archive_path("name").alias("rel_path"),
        size_or_null("content_length").alias("size_bytes"),
    )
    catalog_entries = sentinel_entries.unionByName(
        scenes.select(names.landsat_archive_path("display_id").alias("rel_path")),
        allowMissingColumns=True,
    )
    expected = catalog_entries.groupBy("rel_path").agg(
        (count("size_bytes") > 0).alias("size_known")
    )
    expected_sizes = sentinel_entries.groupBy("rel_path", "size_bytes").agg(
        lit(True).alias("size_fits")
    )
    paths_by_name = (
        _with_file_name(expected)
        .groupBy("file_name")
        .agg(F.min("rel_path").alias("home"))
    )

    files = lookup(_with_file_name(inventory), expected, ["rel_path"], "left")
    files = lookup(files, expected_sizes, ["rel_path", "size_bytes"], "left")
    files = files.selectExpr(
        "*",
        """CASE WHEN size_known IS NULL THEN NULL
                WHEN size_bytes = 0 THEN 'empty'
                WHEN size_known AND size_fits IS NULL THEN 'wrong_size'
                ELSE 'ok' END AS size_verdict""",
    )
    return lookup(files, paths_by_name, ["file_name"], "left").selectExpr(
        "outdir",
        "rel_path",
        "coalesce(size_verdict, if(home IS NULL, 'unknown', 'misplaced')) AS verdict",
        "if(verdict = 'misplaced', home, NULL) AS proper_path",
        *carry,
    )


def prefilter_repair_inputs(
    inventory: DataFrame, products: DataFrame, scenes: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Filter each table to the rows that ``repair_manifest`` needs, to reduce shuffle volume.

    Keeps the possibly damaged files and all catalog entries for their paths, plus a few Bloom
    filter false positives.
    """
    suspect_files = materialize(_find_suspect_files(inventory, products))
    is_suspect = build_bloom_filter(suspect_files.select("rel_path"))

    def filter_to_suspect_paths(entries: DataFrame, path: Column) -> DataFrame:
        with_path = entries.withColumn("rel_path", once(path))
        return materialize(with_path.where(is_suspect).drop("rel_path"))

    products = products.select(
        "name", "content_length", "product_id", "modified_at", "source_pos"
    )
    scenes = scenes.select("display_id", "entity_id", "source_pos")
    return (
        suspect_files,
        filter_to_suspect_paths(products, names.s2_archive_path("name")),
        filter_to_suspect_paths(scenes, names.landsat_archive_path("display_id")),
    )


def _find_suspect_files(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Return empty files and Sentinel files with no catalog entry of the same path and size.

    Only Sentinel catalog entries have a size, so other files cannot have a size mismatch.
    """
    join_keys = ["rel_path", "size_bytes"]
    files = inventory.where("size_bytes = 0 OR startswith(rel_path, 'Sentinel2/')")
    entries = products.select(
        once(names.s2_archive_path("name")).alias("rel_path"),
        size_or_null("content_length").cast("bigint").alias("size_bytes"),
    )
    in_inventory = build_bloom_filter(
        files.selectExpr("rel_path", "bigint(size_bytes) AS size_bytes")
    )
    return lookup(
        files, entries.dropna().where(in_inventory).distinct(), join_keys, "left_anti"
    )


def repair_manifest(
    inventory: DataFrame,
    products: DataFrame,
    scenes: DataFrame,
    matched_tickets: DataFrame,
) -> DataFrame:
    """Return empty and truncated files, each with the ``source_ref`` to download it from, if any."""
    verdicts = reconcile(
        inventory, products, scenes, [*_DAMAGE_COLUMN_EXPRS, "size_verdict"]
    )
    damaged = verdicts.where("size_verdict IN ('empty', 'wrong_size')")
    files = damaged.select("outdir", "rel_path", *DAMAGE_COLUMNS)
    return with_sources(files, products, scenes, matched_tickets)


def find_replacement_files(
    inventory: DataFrame, products: DataFrame, scenes: DataFrame
) -> DataFrame:
    """Pair each outdated file's ``old_path`` with the ``rel_path`` of each of its replacements.

    A Sentinel-2 file is replaced by its scene's deduplicated versions, and a real-time Landsat
    file by the final scene. ``held`` indicates whether the replacement is archived and intact.
    """
    versions = catalog.s2_versions(products)
    outdated = materialize(superseded_files(inventory, versions))
    affected_versions = versions.where(build_bloom_filter(outdated.select("scene_key")))
    replacements = dedup.flag_duplicate_versions(affected_versions).where("kept")
    replacements = replacements.select(
        "scene_key", names.s2_archive_path("name").alias("new_path")
    ).distinct()
    sentinel_pairs = many_to_many_join(
        outdated, materialize(replacements), ["scene_key"]
    )
    landsat_pairs = tier_upgrades(inventory, scenes).where("final_id IS NOT NULL")
    pairs = sentinel_pairs.select("outdir", "rel_path", "new_path").union(
        landsat_pairs.select(
            "outdir", "rel_path", names.landsat_archive_path("final_id")
        )
    )
    pairs = materialize(pairs.toDF("outdir", "old_path", "rel_path"))

    join_keys = ["outdir", "rel_path"]
    archived = inventory.where(build_bloom_filter(pairs.select(join_keys)))
    reconciled = lookup(
        pairs,
        reconcile(archived, products, scenes, _DAMAGE_COLUMN_EXPRS),
        join_keys,
        "left",
    )
    return reconciled.withColumn("held", expr("verdict <=> 'ok'")).drop(
        "verdict", "proper_path"
    )


def with_sources(
    files: DataFrame, products: DataFrame, scenes: DataFrame, matched_tickets: DataFrame
) -> DataFrame:
    """Add the ``service`` and ``source_ref`` from which each ``rel_path`` can be downloaded, if any.

    The source is the latest Sentinel product for the path, or the Landsat scene's latest ticket URL.
    """
    sentinel_sources = products.groupBy(
        names.s2_archive_path("name").alias("rel_path")
    ).agg(
        lit(CDSE).alias("service"),
        max_by("product_id", struct("modified_at", "source_pos")).alias("source_ref"),
    )
    entities = scenes.groupBy(
        names.landsat_archive_path("display_id").alias("rel_path"),
        names.order_label(names.landsat_satellite("display_id")).alias("label"),
    ).agg(max_by("entity_id", "source_pos").alias("entity_id"))
    landsat_sources = lookup(
        entities, get_latest_urls(matched_tickets), ["label", "entity_id"]
    )
    sources = sentinel_sources.union(
        landsat_sources.select("rel_path", lit(M2M), "url")
    )
    return lookup(files, sources, ["rel_path"], "left")


def superseded_files(inventory: DataFrame, versions: DataFrame) -> DataFrame:
    """Return outdated Sentinel-2 files with a recommended action.

    The action is ``delete`` if the latest baseline is already archived, otherwise ``upgrade``.
    """
    s2_files = _with_file_name(inventory).where(
        col("rel_path").rlike(r"^Sentinel2/[^/]*/[^/]*\.zip\z")
        & names.has_tokens("file_name", 7)
    )
    s2_files = s2_files.withColumns(
        {
            "scene_key": names.s2_scene_key("file_name"),
            "held_baseline": names.s2_field("file_name", "baseline"),
        }
    )
    latest_baselines = versions.groupBy("scene_key").agg(
        F.max("baseline").alias("newest_baseline")
    )
    outdated = lookup(s2_files, latest_baselines, ["scene_key"]).where(
        "held_baseline < newest_baseline"
    )
    non_empty = (
        s2_files.where("size_bytes > 0")
        .groupBy("outdir", "scene_key", col("held_baseline").alias("newest_baseline"))
        .agg(lit(True).alias("replaced"))
    )
    return lookup(
        outdated, non_empty, ["outdir", "scene_key", "newest_baseline"], "left"
    ).selectExpr(
        "outdir",
        "rel_path",
        "scene_key",
        "held_baseline",
        "newest_baseline",
        "size_bytes",
        "if(replaced, 'delete', 'upgrade') AS action",
    )


def tier_upgrades(inventory: DataFrame, scenes: DataFrame) -> DataFrame:
    """Return real-time Landsat files with their final version and a recommended action.

    The action is ``wait``, ``upgrade`` or ``delete``.
    """
    realtime_files = _with_file_name(inventory).where(
        col("rel_path").startswith("Landsat/")
        & col("rel_path").endswith("_RT.tar")
        & names.has_tokens("file_name", 5)
    )
    realtime_files = realtime_files.withColumns(names.landsat_acquisition("file_name"))

    acquisition_columns = names.landsat_acquisition("display_id")
    tier = names.landsat_tier("display_id")
    priority = struct(tier == "T1", names.token("display_id", 4), "source_pos")
    final_scenes = (
        scenes.where(tier.isin("T1", "T2") & names.has_tokens("display_id", 5))
        .withColumns(acquisition_columns)
        .groupBy(*acquisition_columns)
        .agg(max_by("display_id", priority).alias("final_id"))
        .withColumn("final_path", names.landsat_archive_path("final_id"))
    )
    non_empty = inventory.where(
        "size_bytes > 0 AND startswith(rel_path, 'Landsat/')"
    ).selectExpr("outdir", "rel_path AS final_path", "true AS replaced")
    matched = lookup(realtime_files, final_scenes, list(acquisition_columns), "left")
    return lookup(matched, non_empty, ["outdir", "final_path"], "left").selectExpr(
        "outdir",
        "rel_path",
        "final_id",
        """CASE WHEN final_id IS NULL THEN 'wait' WHEN replaced THEN 'delete'
                ELSE 'upgrade' END AS action""",
    )


def duplicate_files(inventory: DataFrame) -> DataFrame:
    """Find non-empty files that are duplicates by name and size, and select the copy to keep."""
    groups = (
        _with_file_name(inventory.where("size_bytes > 0"))
        .groupBy("file_name", "size_bytes")
        .agg(
            count("*").alias("copies"),
            count_distinct("outdir").alias("archive_count"),
            F.min(struct("outdir", "rel_path")).alias("keep"),
        )
    )
    return groups.where("copies > 1").selectExpr(
        "file_name",
        "size_bytes",
        "copies",
        "archive_count",
        "size_bytes * (copies - 1) AS spare_bytes",
        "keep.outdir AS keep_outdir",
        "keep.rel_path AS keep_rel_path",
    )


def usage_rollup(inventory: DataFrame) -> DataFrame:
    """Aggregate file counts and bytes for every folder of every archive, including subfolders.

    Files are pre-aggregated per folder, so only those totals are exploded to ancestor folders.
    """
    parent = expr(
        "left(rel_path, length(rel_path) - length(substring_index(rel_path, '/', -1)))"
    )
    folder_totals = inventory.groupBy("outdir", parent.alias("parent")).agg(
        count("*").alias("file_count"),
        count_if(col("size_bytes") == 0).alias("empty_count"),
        F.sum("size_bytes").alias("total_bytes"),
        F.max("modified_at").alias("last_modified"),
    )
    levels = folder_totals.selectExpr(
        "*", "explode(sequence(0, regexp_count(parent, '/'))) AS depth"
    )
    folder = expr(
        "if(depth = 0, '', substring_index(parent, '/', depth) || '/') AS folder"
    )
    return levels.groupBy("outdir", folder, "depth").agg(
        *(
            F.sum(name).alias(name)
            for name in ("file_count", "empty_count", "total_bytes")
        ),
        F.max("last_modified").alias("last_modified"),
    )


def _with_file_name(files: DataFrame) -> DataFrame:
    return files.withColumn("file_name", names.file_name("rel_path"))
