"""Compare search results with the archive inventory to decide what to download and where.

A *plan* has one row per search result, with an ``action``. A *manifest* has one row per file to
write, deduplicated across searches.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    max_by,
    min_by,
    sort_array,
    when,
)

from scenecat import missions
from scenecat.functions import names, predicates
from scenecat.operators import orders
from scenecat.operators.ranking import mark_first
from scenecat.operators.runtime_filter import split_by_keys
from scenecat.operators.skew import lookup
from scenecat.session import materialize

DESTINATION_KEY = ("outdir", "rel_path")


def filter_pending_downloads(plan: DataFrame) -> DataFrame:
    """Return the plan rows that require a download."""
    return plan.where("action = 'fetch'")


def plan_s2_fetch(results: DataFrame, inventory: DataFrame) -> DataFrame:
    """Add ``rel_path`` and ``action`` to Sentinel catalog results, which must include ``outdir``.

    The action is ``listed`` (no archive), ``malformed``, ``held`` (already downloaded) or
    ``fetch``. Empty files are downloaded again. Both sides are prefiltered so that only possible
    matches are shuffled for the join. This reads ``results`` three times, so materialize it if it
    is expensive to compute.
    """
    with_paths = results.withColumn("rel_path", names.s2_archive_path("name"))
    non_empty_files = _filter_by_folder(inventory, "Sentinel2/").where("size_bytes > 0")
    files, _ = split_by_keys(non_empty_files, with_paths.select(*DESTINATION_KEY))
    candidates, missing = split_by_keys(with_paths, files.select(*DESTINATION_KEY))
    flagged = _with_held_flag(candidates, files).unionByName(
        missing.withColumn("held", lit(False))
    )
    action = """CASE WHEN outdir IS NULL THEN 'listed' WHEN rel_path IS NULL THEN 'malformed'
        WHEN held THEN 'held' ELSE 'fetch' END"""
    return flagged.withColumn("action", expr(action)).drop("held")


def s2_manifest(plan: DataFrame) -> DataFrame:
    """Return one row per pending Sentinel file, with its first ``product_id`` in catalog order."""
    first_product_id = min_by("product_id", "source_pos").alias("product_id")
    return (
        filter_pending_downloads(plan).groupBy(*DESTINATION_KEY).agg(first_product_id)
    )


def check_landsat_archive(results: DataFrame, inventory: DataFrame) -> DataFrame:
    """Check Landsat results against their ``outdir``, ``pathrow_list`` and ``tier_list`` columns.

    Adds ``rel_path``; ``held``, true if the file exists, even if it is empty; and ``selected``,
    true if the scene has a well-formed id that passes both list filters.
    """
    is_selected = (
        names.landsat_well_formed("display_id")
        & predicates.pathrow_passes("display_id", "pathrow_list")
        & predicates.tier_passes("display_id", "tier_list")
    )
    with_paths = results.withColumns(
        {"rel_path": names.landsat_archive_path("display_id"), "selected": is_selected}
    )
    return _with_held_flag(
        with_paths.drop("pathrow_list", "tier_list"),
        _filter_by_folder(inventory, "Landsat/"),
    )


def plan_landsat_fetch(checked_results: DataFrame, options: DataFrame) -> DataFrame:
    """Add ``satellite`` and ``action`` to the output of ``check_landsat_archive``.

    Orders identify scenes by entity id, so only the first of several results with the same entity
    is fetched; the duplicates are marked ``same_entity``. The plan is materialized.
    """
    orderable = (
        orders.filter_usable_options(options)
        .groupBy("entity_id")
        .agg(lit(True).alias("usable"))
    )
    satellite = names.landsat_satellite("display_id")
    skip_reason = (
        when(col("outdir").isNull(), "listed")
        .when(col("rel_path").isNull(), "malformed")
        .when(col("held"), "held")
        .when(~col("selected"), "filtered")
        .when(~satellite.isin(*missions.SENSORS), "unknown_sensor")
        .when(col("usable").isNull(), "unavailable")
    )
    with_skip_reason = lookup(
        checked_results, orderable, ["entity_id"], "left"
    ).withColumns({"satellite": satellite, "obstacle": skip_reason})
    dedup_keys = ["search_id", "satellite", "entity_id", "obstacle"]
    ranked = mark_first(with_skip_reason, dedup_keys, ["first_hit"])
    action = expr("coalesce(obstacle, if(is_first, 'fetch', 'same_entity')) AS action")
    return materialize(
        ranked.select(*checked_results.columns, "satellite", action).drop("first_hit")
    )


def landsat_fetch_counts(criteria: DataFrame, checked_results: DataFrame) -> DataFrame:
    """Count the scenes found, already downloaded and pending per Landsat search with an ``outdir``.

    ``already_downloaded`` is counted before the path/row and tier filters are applied.
    """
    counts = checked_results.groupBy("search_id").agg(
        count("*").alias("found"),
        count_if("held").alias("already_downloaded"),
        count_if(col("selected") & ~col("held")).alias("to_download"),
    )
    download_searches = criteria.where(
        (col("service") == missions.M2M) & col("outdir").isNotNull()
    )
    return (
        download_searches.select("search_id")
        .join(counts, "search_id", "left")
        .fillna(0)
    )


def landsat_order_items(plan: DataFrame, options: DataFrame) -> DataFrame:
    """Return one row per search and product to order, with the sensor's ``label`` and ``dataset``."""
    entities = (
        _filter_pending_orders(plan)
        .select("search_id", "satellite", "entity_id")
        .distinct()
    )
    return lookup(entities, orders.available_products(options), ["entity_id"]).select(
        "search_id",
        "satellite",
        names.order_label("satellite").alias("label"),
        names.sensor_dataset("satellite").alias("dataset"),
        "entity_id",
        "product_id",
    )


def landsat_order_batches(plan: DataFrame, options: DataFrame) -> DataFrame:
    """Return one row per search and sensor with products to order, as a comma-separated string.

    Each string is one request to the service. ``landsat_order_items`` returns the same orders with
    one row per product.
    """
    batch_keys = ["search_id", "satellite"]
    item = concat("entity_id", lit(":"), "product_id")
    batches = (
        landsat_order_items(plan, options)
        .groupBy(*batch_keys, "label", "dataset")
        .agg(
            count("*").alias("product_count"),
            concat_ws(",", sort_array(collect_list(item))).alias("products"),
        )
    )
    scene_counts = (
        _filter_pending_orders(plan)
        .groupBy(*batch_keys)
        .agg(count("*").alias("scene_count"))
    )
    return batches.join(scene_counts, batch_keys).select(
        *batch_keys, "label", "dataset", "scene_count", "product_count", "products"
    )


def landsat_manifest(plan: DataFrame, matched_tickets: DataFrame) -> DataFrame:
    """Return one row per pending Landsat file, with its ``entity_id`` and ticket ``url``, if any."""
    label = names.order_label("satellite").alias("label")
    last_entity_id = max_by("entity_id", "source_pos").alias("entity_id")
    pending_files = (
        filter_pending_downloads(plan)
        .groupBy(*DESTINATION_KEY, label)
        .agg(last_entity_id)
    )
    with_urls = lookup(
        pending_files,
        orders.get_latest_urls(matched_tickets),
        ["label", "entity_id"],
        "left",
    )
    return with_urls.select(*DESTINATION_KEY, "entity_id", "url")


def local_copy_plan(
    s2_plan: DataFrame, landsat_plan: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Return pending files that exist in another archive, with the largest copy as the source."""
    columns = ["search_id", *DESTINATION_KEY]
    pending = (
        filter_pending_downloads(s2_plan)
        .select(columns)
        .union(filter_pending_downloads(landsat_plan).select(columns))
    )
    pending_files = pending.groupBy(*DESTINATION_KEY).agg(
        count_distinct("search_id").alias("search_count")
    )
    # A pending file is missing or empty in its own archive, so any non-empty copy is in another.
    copy_sources = (
        inventory.where("size_bytes > 0")
        .groupBy("rel_path")
        .agg(
            expr("min(struct(-size_bytes, outdir AS from_outdir, size_bytes)) AS donor")
        )
    )
    return lookup(pending_files, copy_sources, ["rel_path"]).select(
        *DESTINATION_KEY, "donor.from_outdir", "donor.size_bytes", "search_count"
    )


def download_volume(
    s2_plan: DataFrame, landsat_plan: DataFrame, options: DataFrame
) -> DataFrame:
    """Count the distinct files and bytes that the pending downloads add to each archive.

    ``s2_plan`` must include the catalog's ``content_length``.
    """

    def select_sizes(plan: DataFrame, service: str, size_col: str) -> DataFrame:
        known_size = predicates.size_or_null(size_col).alias("size")
        return plan.select(
            *DESTINATION_KEY, lit(service).alias("service"), "search_id", known_size
        )

    bundle_sizes = (
        orders.filter_usable_options(options)
        .groupBy("entity_id")
        .agg(F.max("filesize").alias("size"))
    )
    pending = select_sizes(
        filter_pending_downloads(s2_plan), missions.CDSE, "content_length"
    ).union(
        select_sizes(
            lookup(filter_pending_downloads(landsat_plan), bundle_sizes, ["entity_id"]),
            missions.M2M,
            "size",
        )
    )
    pending = materialize(pending)
    archive_keys = ["outdir", "service"]
    request_counts = pending.groupBy(*archive_keys).agg(
        count("*").alias("plan_rows"), count_distinct("search_id").alias("search_count")
    )
    file_sizes = pending.groupBy(*archive_keys, "rel_path").agg(
        F.max("size").alias("size")
    )
    volume = file_sizes.groupBy(*archive_keys).agg(
        count("*").alias("file_count"),
        coalesce(F.sum("size"), lit(0)).alias("known_bytes"),
        count_if(col("size").isNull()).alias("unknown_count"),
    )
    return request_counts.join(volume, archive_keys)


def _filter_by_folder(inventory: DataFrame, folder: str) -> DataFrame:
    return inventory.where(col("rel_path").startswith(folder))


def _with_held_flag(df: DataFrame, files: DataFrame) -> DataFrame:
    joined = lookup(
        df, files.selectExpr(*DESTINATION_KEY, "true AS held"), DESTINATION_KEY, "left"
    )
    return joined.fillna({"held": False})


def _filter_pending_orders(plan: DataFrame) -> DataFrame:
    return plan.where("action IN ('fetch', 'same_entity', 'unavailable')")
