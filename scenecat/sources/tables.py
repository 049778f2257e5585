"""Schemas and batch and streaming readers for the input tables."""

from collections.abc import Sequence
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scenecat import files
from scenecat.functions.geometry import BBOX_COLUMNS
from scenecat.operators.layouts import PARTITION_COLUMNS, Layout
from scenecat.sinks.store import StoredTable, Workspace

SCHEMAS = {
    "cdse_products": """
        source_pos bigint, product_id string, name string, collection string,
        product_type string, tile_id string, cloud_cover double, sensing_time timestamp,
        published_at timestamp, modified_at timestamp, content_length bigint, footprint string""",
    "landsat_scenes": """
        source_pos bigint, display_id string, entity_id string, dataset string, acquired date,
        cloud_cover double, xmin double, ymin double, xmax double, ymax double""",
    "search_responses": """
        response_id bigint, service string, target string, received_at timestamp,
        http_status int, body string""",
    "aoi_features": "feature_id bigint, aoi_id string, epsg int, geometry string",
    "aoi_files": "path string, content binary",
    "searches": """
        search_id bigint, submitted_at timestamp, service string, aoi_id string,
        date_start date, date_end date, max_cc int, data_collection string,
        tile_list array<string>, filter_baseline boolean, filter_date boolean,
        ron_list array<string>, sat_list array<string>, pathrow_list array<string>,
        tier_list array<string>, outdir string""",
    "request_configs": "request_id bigint, submitted_at timestamp, config string",
    "archive_inventory": "outdir string, rel_path string, size_bytes bigint, modified_at timestamp",
    "download_options": """
        entity_id string, product_id string, available boolean, download_system string,
        filesize bigint""",
    "order_records": """
        order_id bigint, label string, ordered_at timestamp, download_id bigint,
        entity_id string, status string""",
    "download_tickets": """
        order_id bigint, label string, poll_no int, seen_at timestamp, download_id bigint,
        entity_id string, url string""",
    "transfer_replies": """
        source_ref string, attempt int, service string, replied_at timestamp, http_status int,
        body binary""",
    "crs_definitions": "crs_code bigint, wkt string",
    "grid_features": "feature_id bigint, aoi_id string, crs_code bigint, geometry string",
    "search_exchanges": """
        exchange_id bigint, service string, target string, tile string, date_start date,
        date_end date, max_cc int, xmin double, ymin double, xmax double, ymax double,
        page_offset int, replied_at timestamp, http_status int, body string""",
    "order_exchanges": """
        exchange_id bigint, order_id bigint, label string, endpoint string, call_no int,
        replied_at timestamp, http_status int, body string""",
}

# A large backlog is processed in micro-batches of this many files, with a checkpoint after each.
MAX_FILES_PER_BATCH = 10_000

Folders = str | PathLike | Sequence[str | PathLike]


class Tables:
    """Reads each table in ``SCHEMAS`` from a Parquet file or directory named ``<name>.parquet``.

    A ``StoredTable`` that a job wrote as ``<name>`` is also accepted. Multiple directories are
    searched in order, so listing a workspace before the inputs makes its merged or searchable
    catalog take precedence. Keyword arguments override individual tables with DataFrames.
    """

    def __init__(
        self, spark: SparkSession, data_dir: Folders = (), **replacements: DataFrame
    ):
        if unknown_tables := replacements.keys() - SCHEMAS.keys():
            raise ValueError(f"unknown tables: {sorted(unknown_tables)}")
        self.spark = spark
        self.data_dir = str(data_dir) if isinstance(data_dir, PathLike) else data_dir
        folders = [self.data_dir] if isinstance(self.data_dir, str) else data_dir
        self._folders = [str(folder).rstrip("/") for folder in folders]
        self._replacements = replacements

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._replacements:
            return self._replacements[name]
        location = self._find(name, f"{name}.parquet")
        if location is None:
            raise KeyError(f"there is no table {name} in {self._folders}")
        if location.endswith(".parquet"):
            return self.spark.read.schema(SCHEMAS[name]).parquet(location)
        stored_df = StoredTable(self.spark, location).read()
        pruning_columns = [
            column
            for column in (*BBOX_COLUMNS, *PARTITION_COLUMNS)
            if column in stored_df.columns
        ]
        return stored_df.select(
            *dict.fromkeys([*StructType.fromDDL(SCHEMAS[name]).names, *pruning_columns])
        )

    def __contains__(self, name: str) -> bool:
        return (
            name in self._replacements
            or self._find(name, f"{name}.parquet") is not None
        )

    def or_empty(self, name: str) -> DataFrame:
        """Return the table, or an empty DataFrame if it does not exist."""
        return self[name] if name in self else self.empty(name)

    def empty(self, name: str) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return self.spark.createDataFrame([], SCHEMAS[name]).limit(0)

    def replacing(self, **replacements: DataFrame) -> "Tables":
        """Return a copy with the given tables overridden."""
        return Tables(
            self.spark, self.data_dir, **{**self._replacements, **replacements}
        )

    def lay_out(self, name: str, layout: Layout, workspace: Workspace) -> DataFrame:
        """Write a table to the workspace and return the stored rows without partition columns."""
        return (
            workspace.table(name, layout=layout)
            .replace(self[name])
            .drop(*layout.partitions)
        )

    def stream(self, name: str) -> DataFrame:
        """Read a Parquet table as a stream that processes each file once."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        reader = reader.option("maxFilesPerTrigger", MAX_FILES_PER_BATCH)
        folder = (self._find(f"{name}.parquet") or f"{self._folders[0]}/").rpartition(
            "/"
        )[0]
        # A streaming source's literal path must be a directory, but a glob can also match a file.
        return reader.parquet(f"{folder}/{{{name}.parquet}}")

    def _find(self, *names: str) -> str | None:
        def is_table(location: str) -> bool:
            return files.spark_path_exists(self.spark, location) and (
                location.endswith(".parquet")
                or StoredTable(self.spark, location).exists()
            )

        locations = (f"{folder}/{name}" for folder in self._folders for name in names)
        return next(filter(is_table, locations), None)
