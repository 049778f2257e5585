"""Download search results into archives: plan, order, transfer and update the inventory."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from scenecat.missions import CDSE, M2M
from scenecat.operators import archive_audit, fetch, orders
from scenecat.operators.cdse_search import cdse_results
from scenecat.operators.criteria import filter_accepted
from scenecat.operators.fetch import DESTINATION_KEY
from scenecat.operators.landsat_search import landsat_results
from scenecat.operators.layouts import INVENTORY, prune_inventory
from scenecat.operators.runtime_filter import build_bloom_filter
from scenecat.operators.skew import lookup, with_group_stats
from scenecat.session import materialize, run_concurrently
from scenecat.sinks.hosts import Host, RecordedHost
from scenecat.sinks.store import StoredTable, Workspace
from scenecat.sinks.transfer import transfer
from scenecat.sources.live_results import LiveResults
from scenecat.sources.tables import Tables
from scenecat.workflows.searching import build_search_criteria


def plan_s2_fetch(
    tables: Tables,
    criteria: DataFrame,
    carry: Sequence[str] = (),
    live: LiveResults | None = None,
) -> DataFrame:
    """Build the Sentinel fetch plan from a catalog search, or from ``live`` results if given."""

    def search() -> DataFrame:
        if live:
            return live.cdse_results(criteria, ["outdir", *carry])
        return cdse_results(criteria, tables["cdse_products"], ["outdir", *carry])

    return fetch.plan_s2_fetch(
        *_search_with_inventory(search, tables, filter_accepted(criteria, CDSE))
    )


def check_landsat_results(
    tables: Tables, criteria: DataFrame, live: LiveResults | None = None
) -> DataFrame:
    """Check Landsat catalog or ``live`` results against the archive and path/row and tier lists."""
    searches = filter_accepted(criteria, M2M).select(
        "search_id", "outdir", "pathrow_list", "tier_list"
    )

    def search() -> DataFrame:
        if live:
            return live.landsat_results()
        return landsat_results(criteria, tables["landsat_scenes"])

    results, inventory = _search_with_inventory(search, tables, searches)
    return fetch.check_landsat_archive(
        lookup(results, searches, ["search_id"]), inventory
    )


def plan_landsat_fetch(
    tables: Tables, criteria: DataFrame, live: LiveResults | None = None
) -> DataFrame:
    """Build the Landsat fetch plan from the output of ``check_landsat_results``."""
    checked_results = check_landsat_results(tables, criteria, live)
    return fetch.plan_landsat_fetch(checked_results, tables["download_options"])


def _search_with_inventory(
    search_fn: Callable[[], DataFrame], tables: Tables, searches: DataFrame
) -> list[DataFrame]:
    """Return the search results and the inventory pruned to ``searches``, built concurrently."""
    return run_concurrently(
        tables.spark,
        search_fn,
        lambda: prune_inventory(tables["archive_inventory"], searches),
    )


def build_fetch_plans(tables: Tables, s2_carry: Sequence[str] = ()) -> list[DataFrame]:
    """Return the Sentinel and Landsat fetch plans for all searches with an ``outdir``."""
    criteria = build_search_criteria(tables, having="outdir")
    return run_concurrently(
        tables.spark,
        lambda: plan_s2_fetch(tables, criteria, s2_carry),
        lambda: plan_landsat_fetch(tables, criteria),
    )


def union_manifests(s2_manifest: DataFrame, landsat_manifest: DataFrame) -> DataFrame:
    """Union the pending files of both services into one manifest."""
    columns = [*DESTINATION_KEY, "service", "source_ref"]
    return s2_manifest.select(columns).union(landsat_manifest.select(columns))


class Downloader:
    """Downloads search results into archives under ``root``.

    ``root`` defaults to the workspace's ``archives`` directory, and ``host`` to a replay of the
    ``transfer_replies`` table. A rerun with the same root and workspace transfers only the files
    that are still missing.
    """

    def __init__(
        self,
        tables: Tables,
        workspace: Workspace,
        root: str | None = None,
        host: Host | None = None,
    ):
        self.tables = tables
        self.workspace = workspace
        self.root = root or workspace.path("archives")
        self.host = host or RecordedHost(tables["transfer_replies"])

    def download_s2(self) -> DataFrame:
        """Download results of Sentinel searches with an ``outdir``; write ``malformed_names``."""
        plan = materialize(
            plan_s2_fetch(
                self.tables, build_search_criteria(self.tables, CDSE, "outdir")
            )
        )
        with self.workspace.publishing(
            malformed_names=plan.where("action = 'malformed'")
        ):
            return self.transfer(self.s2_manifest(plan))

    def download_landsat(self) -> DataFrame:
        """Download results of Landsat searches with an ``outdir``; write ``counts`` and ``orders``."""
        criteria = build_search_criteria(self.tables, M2M, "outdir")
        options = self.tables["download_options"]
        plan = fetch.plan_landsat_fetch(
            check_landsat_results(self.tables, criteria), options
        )
        with self.workspace.publishing(
            counts=fetch.landsat_fetch_counts(criteria, plan),
            orders=fetch.landsat_order_items(plan, options),
        ):
            return self.transfer(self.landsat_manifest(plan))

    def s2_manifest(self, plan: DataFrame) -> DataFrame:
        """Return the pending Sentinel files, with the product ID as ``source_ref``."""
        source_cols = {"service": lit(CDSE), "source_ref": col("product_id")}
        return fetch.s2_manifest(plan).withColumns(source_cols)

    def landsat_manifest(
        self, plan: DataFrame, tickets: DataFrame | None = None
    ) -> DataFrame:
        """Return the pending Landsat files, with the ticket URL (if any) as ``source_ref``.

        ``tickets`` defaults to the matched tickets from the account's order history.
        """
        source_cols = {"service": lit(M2M), "source_ref": col("url")}
        if tickets is None:
            history = self.tables["download_tickets"], self.tables["order_records"]
            tickets = orders.match_tickets_for_entities(
                fetch.filter_pending_downloads(plan), *history
            )
        return fetch.landsat_manifest(plan, tickets).withColumns(source_cols)

    def transfer(
        self, manifest: DataFrame, replace_once_per: Sequence[str] = ()
    ) -> DataFrame:
        """Transfer a manifest's files. Scenes whose order is not ready get status ``no_ticket``."""
        outcomes = transfer(
            manifest, self.host, self.root, self.workspace, replace_once_per
        )
        return outcomes.withColumn(
            "status", expr("if(source_ref IS NULL, 'no_ticket', status)")
        )

    def sync_manifest(self) -> DataFrame:
        """Return the manifest of an unfinished sync, or build one from the stored inventory."""
        manifest_table = self.workspace.table("sync_manifest")
        if manifest_table.exists() and not manifest_table.read().isEmpty():
            return manifest_table.read()
        tables = self.tables.replacing(archive_inventory=self._inventory().read())
        s2_plan, landsat_plan = build_fetch_plans(tables)
        return manifest_table.replace(
            union_manifests(
                self.s2_manifest(s2_plan), self.landsat_manifest(landsat_plan)
            )
        )

    def sync(self) -> DataFrame:
        """Start or resume all downloads, and upsert the saved files into ``archive_inventory``.

        That table is the workspace's own copy of the inventory. Its ``change`` column is
        ``added``, ``replaced`` or ``unchanged``. A completed sync clears its manifest, so the
        next run picks up new searches and products.
        """
        manifest = self.sync_manifest()
        inventory = self._record(self.transfer(manifest))
        self.workspace.table("sync_manifest").replace(manifest.limit(0))
        return inventory

    def repair(self) -> DataFrame:
        """Re-download empty or truncated files and update their sizes in ``archive_inventory``.

        A damaged file is kept until its replacement is fully downloaded.
        """
        tables = self.tables
        candidate_files, products, scenes = archive_audit.prefilter_repair_inputs(
            tables["archive_inventory"],
            tables["cdse_products"],
            tables["landsat_scenes"],
        )
        is_relevant = orders.build_download_filter(scenes, tables["download_tickets"])
        tickets = self._matched_tickets().where(is_relevant)
        manifest = archive_audit.repair_manifest(
            candidate_files, products, scenes, tickets
        )
        outcomes = self.transfer(
            manifest, replace_once_per=archive_audit.DAMAGE_COLUMNS
        )
        self._record(outcomes)
        return outcomes

    def upgrade(self) -> DataFrame:
        """Download replacements for outdated files; return one row per ``old_path`` and replacement.

        An old file is ``retired`` once all its replacements have status ``held`` or ``saved``. It
        is then removed from the stored ``archive_inventory`` and listed in ``retired_files``.
        Deleting the file itself is left to the archive owner.
        """
        catalogs = self.tables["cdse_products"], self.tables["landsat_scenes"]
        replacements = materialize(
            archive_audit.find_replacement_files(
                self.tables["archive_inventory"], *catalogs
            )
        )
        to_fetch = (
            replacements.where("NOT held")
            .select(*DESTINATION_KEY, *archive_audit.DAMAGE_COLUMNS)
            .distinct()
        )
        manifest = archive_audit.with_sources(
            to_fetch, *catalogs, self._matched_tickets()
        )
        outcomes = self.transfer(
            manifest, replace_once_per=archive_audit.DAMAGE_COLUMNS
        )

        joined = lookup(
            replacements.drop(*archive_audit.DAMAGE_COLUMNS),
            outcomes,
            DESTINATION_KEY,
            "left",
        )
        is_replaced = expr("bool_and(status IN ('held', 'saved'))")
        upgrades = with_group_stats(
            joined.fillna({"status": "held"}),
            ["outdir", "old_path"],
            retired=is_replaced,
        )
        upgrades = materialize(upgrades)
        retired = (
            upgrades.where("retired")
            .selectExpr("outdir", "old_path AS rel_path")
            .distinct()
        )
        retired = self.workspace.table("retired_files").replace(retired)
        remaining = self._record(outcomes).join(
            retired, list(DESTINATION_KEY), "left_anti"
        )
        self._inventory().overwrite(remaining)
        return upgrades

    def _matched_tickets(self) -> DataFrame:
        return orders.match_tickets(
            self.tables["download_tickets"], self.tables["order_records"]
        )

    def _inventory(self) -> StoredTable:
        inventory_table = self.workspace.table(
            "archive_inventory", DESTINATION_KEY, INVENTORY
        )
        if not inventory_table.exists():
            source_inventory = self.tables["archive_inventory"]
            inventory_table.overwrite(
                source_inventory.withColumn("change", lit("unchanged"))
            )
        return inventory_table

    def _record(self, outcomes: DataFrame) -> DataFrame:
        """Upsert the saved files into the stored inventory and return the full inventory."""
        saved = outcomes.where("status = 'saved'")
        existing = prune_inventory(self.tables["archive_inventory"], saved)
        existing = existing.where(build_bloom_filter(saved.select(*DESTINATION_KEY)))
        saved = lookup(
            saved,
            existing.selectExpr(*DESTINATION_KEY, "true AS known"),
            DESTINATION_KEY,
            "left",
        )
        inventory_table = self._inventory()
        inventory_table.upsert(
            saved.selectExpr(
                *DESTINATION_KEY,
                "size_bytes",
                "current_timestamp() AS modified_at",
                "if(known, 'replaced', 'added') AS change",
            )
        )
        return inventory_table.read()
