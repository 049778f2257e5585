"""Client for running searches, downloads and configurations on stored tables or live services."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, lit

from scenecat import missions
from scenecat.operators import fetch, requests
from scenecat.operators.cdse_search import cdse_results
from scenecat.operators.criteria import rejected_searches
from scenecat.operators.landsat_search import landsat_results, with_positions
from scenecat.operators.layouts import PARTITION_COLUMNS
from scenecat.session import materialize
from scenecat.sinks.hosts import Host, RecordedHost
from scenecat.sinks.http import Accounts, HttpHost
from scenecat.sinks.store import Workspace
from scenecat.sources.areas import read_areas
from scenecat.sources.folders import Paths, read_configs
from scenecat.sources.inventory import scan_archives, scan_folder
from scenecat.sources.live_results import LiveResults
from scenecat.sources.tables import Folders, Tables
from scenecat.workflows.downloading import Downloader, check_landsat_results
from scenecat.workflows.fulfilment import with_undelivered_status, run_live_orders
from scenecat.workflows.live import check_credentials, fetch_complete_results
from scenecat.workflows.requests import run_requests
from scenecat.workflows.searching import (
    Area,
    Day,
    Texts,
    build_search_criteria,
    text_list,
    with_single_search,
)


class Client:
    """Searches the catalogs in ``tables``, or the live services if none, and downloads from a host.

    The host defaults to the live services, with credentials from the environment. With ``replay``,
    downloads use the recorded orders and responses in ``tables`` instead. The recorded bodies are
    placeholders, so never replay into a real archive.

    The workspace persists responses, orders and receipts; reuse it to resume an interrupted call.
    Invalid credentials raise ``SignInRefused`` before a call does any work.
    """

    def __init__(
        self,
        tables: Tables,
        workspace: Workspace | None = None,
        host: Host | None = None,
        replay: bool = False,
    ):
        self.tables = tables
        self.workspace = workspace or Workspace(tables.spark)
        self.replay = replay
        if replay:
            self.host = RecordedHost(tables["transfer_replies"])
        else:
            self.host = host or HttpHost(Accounts.from_environment())

    @classmethod
    def stored(
        cls,
        spark: SparkSession,
        data_dir: Folders,
        work_dir: str | None = None,
        replay: bool = False,
    ) -> "Client":
        """Create a client that searches the catalog tables in ``data_dir``."""
        return cls(Tables(spark, data_dir), Workspace(spark, work_dir), replay=replay)

    @classmethod
    def live(
        cls, spark: SparkSession, work_dir: str | None = None, **overrides: DataFrame
    ) -> "Client":
        """Create a client that searches the live services. Pass ``crs_definitions`` to add CRSs."""
        return cls(Tables(spark, **overrides), Workspace(spark, work_dir))

    def find_sentinel(
        self,
        date_start: Day,
        date_end: Day,
        area: Area = None,
        data_collection: str = missions.LEVEL_1C,
        max_cc: int = missions.DEFAULT_MAX_CLOUD,
        tile_list: Texts = None,
        filter_baseline: bool = True,
        filter_date: bool = True,
        ron_list: Texts = None,
    ) -> DataFrame:
        """Return the matching Sentinel products with all catalog columns plus ``tile``.

        A live search adds ``item``, the raw JSON of all fields returned by the service.
        ``filter_baseline`` and ``filter_date`` toggle the baseline and footprint rules respectively.
        Raises ``ValueError`` for an unsupported collection or an invalid area.
        """
        tables, criteria = self._search(
            missions.CDSE,
            date_start,
            date_end,
            area,
            data_collection=data_collection,
            max_cc=max_cc,
            tile_list=tile_list,
            filter_baseline=filter_baseline,
            filter_date=filter_date,
            ron_list=ron_list,
        )
        if live_results := self._live_results(criteria):
            columns = live_results.product_columns
            return live_results.cdse_results(criteria, fetch=columns).select(
                *columns, "tile"
            )
        products = tables["cdse_products"]
        columns = products.drop(*PARTITION_COLUMNS).columns
        return cdse_results(criteria, products, fetch=columns).select(*columns, "tile")

    def find_landsat(
        self,
        date_start: Day,
        date_end: Day,
        area: Area = None,
        max_cc: int = missions.DEFAULT_MAX_CLOUD,
        sat_list: Texts = None,
    ) -> DataFrame:
        """Return the matching Landsat scenes with their ``position`` in the result list.

        Raises ``ValueError`` for an invalid area.
        """
        tables, criteria = self._search(
            missions.M2M, date_start, date_end, area, max_cc=max_cc, sat_list=sat_list
        )
        if live_results := self._live_results(criteria):
            return with_positions(live_results.landsat_results()).drop("search_id")
        return with_positions(landsat_results(criteria, tables["landsat_scenes"])).drop(
            "search_id"
        )

    def download_sentinel(self, products: DataFrame, outdir: str) -> DataFrame:
        """Download ``find_sentinel`` results missing from ``outdir``; return one row per file."""
        self.host.sign_in(missions.CDSE, to_download=True)
        inventory = scan_folder(self.tables.spark, outdir)
        requested = products.selectExpr(
            "source_pos", "product_id", "name", "'' AS outdir"
        )
        plan = materialize(fetch.plan_s2_fetch(requested, inventory))
        self.workspace.publish(malformed_names=plan.where("action = 'malformed'"))
        downloader = Downloader(self.tables, self.workspace, outdir, self.host)
        return downloader.transfer(downloader.s2_manifest(plan)).drop("outdir")

    def download_landsat(
        self,
        scenes: DataFrame,
        outdir: str,
        pathrow_list: Texts = None,
        tier_list: Texts = None,
    ) -> DataFrame:
        """Order and download ``find_landsat`` results that pass the filters and ``outdir`` lacks.

        Blocks until every scene is downloaded, ``refused`` or ``failed``; ``error`` holds the
        reason. A failed order does not block the others.
        """
        self.host.sign_in(missions.M2M, to_download=True)
        request_columns = {
            "search_id": lit(0),
            "outdir": lit(""),
            "first_hit": col("position"),
            "pathrow_list": text_list(pathrow_list),
            "tier_list": text_list(tier_list),
        }
        inventory = scan_folder(self.tables.spark, outdir)
        checked = materialize(
            fetch.check_landsat_archive(scenes.withColumns(request_columns), inventory)
        )
        downloader = self._after_ordering(self.tables, outdir, lambda: checked)
        plan = fetch.plan_landsat_fetch(checked, downloader.tables["download_options"])
        outcomes = downloader.transfer(downloader.landsat_manifest(plan)).drop("outdir")
        return (
            outcomes
            if self.replay
            else with_undelivered_status(outcomes, self.workspace)
        )

    def run(self, configs: Paths, root: str) -> DataFrame:
        """Run JSON configuration files, resolving each ``output_directory`` under ``root``.

        An area that is not in the tables is read from the file named in the configuration.
        If there is no ``archive_inventory`` table, the archives are scanned to build one.
        """
        configs_df = read_configs(self.tables.spark, configs)
        tables = self._with_configs(
            self.workspace.table("request_configs").replace(configs_df)
        )
        check_credentials(
            self.host, tables["searches"].where("outdir IS NOT NULL"), to_download=True
        )
        if "archive_inventory" not in tables:
            inventory = scan_archives(tables["searches"], root)
            tables = tables.replacing(archive_inventory=materialize(inventory))
        criteria = build_search_criteria(tables)
        live_results = self._live_results(criteria)

        def check_scenes() -> DataFrame:
            return materialize(
                check_landsat_results(
                    tables, criteria.where("outdir IS NOT NULL"), live_results
                )
            )

        return run_requests(
            self._after_ordering(tables, root, check_scenes), live_results
        )

    def _search(
        self,
        service: str,
        date_start: Day,
        date_end: Day,
        area: Area,
        **columns: object,
    ) -> tuple[Tables, DataFrame]:
        tables = with_single_search(
            self.tables, service, date_start, date_end, area, **columns
        )
        criteria = build_search_criteria(tables)
        if rejected := rejected_searches(criteria).first():
            raise ValueError(f"the search cannot run: {rejected.reason}")
        return tables, criteria

    def _live_results(self, criteria: DataFrame) -> LiveResults | None:
        """Fetch results from the live services, or return None if the client has stored catalogs."""
        tables = self.tables
        if tables.data_dir or "cdse_products" in tables or "landsat_scenes" in tables:
            return None
        return fetch_complete_results(criteria, self.host, self.workspace)

    def _after_ordering(
        self, tables: Tables, root: str, check_scenes: Callable[[], DataFrame]
    ) -> Downloader:
        """Order the checked scenes and return a downloader. Replay mode uses recorded orders."""
        if not self.replay:
            tables = run_live_orders(
                Downloader(tables, self.workspace, root, self.host), check_scenes()
            )
        return Downloader(tables, self.workspace, root, self.host)

    def _with_configs(self, configs: DataFrame) -> Tables:
        tables = self.tables
        known_features = tables.or_empty("aoi_features")
        has_unknown_aoi = array_contains("broken_rules", requests.KNOWN_AOI_RULE)
        unresolved_configs = requests.validate_configs(configs, known_features).where(
            has_unknown_aoi
        )
        features = known_features.unionByName(
            read_areas(unresolved_configs, tables.or_empty("crs_definitions"))
        )
        valid_requests = requests.valid_requests(
            requests.validate_configs(configs, features)
        )
        searches = materialize(requests.as_searches(valid_requests))
        return tables.replacing(
            request_configs=configs, aoi_features=features, searches=searches
        )
