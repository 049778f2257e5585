"""Maintain catalog tables with one row per product or scene, holding its latest version in full."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, expr, lit, max_by, struct, when

from scenecat.operators import layouts
from scenecat.operators.ranking import number_rows
from scenecat.operators.skew import broadcast_if_small
from scenecat.session import materialize, run_concurrently
from scenecat.sinks.store import PREVIOUS_PARTITION_COLUMN, Workspace
from scenecat.sources.responses import (
    ARRIVAL_ORDER,
    IngestResult,
    ingest_products,
    ingest_scenes,
)


class CatalogSpec(NamedTuple):
    """A catalog's table name, primary key, version columns, ingest function and layout."""

    name: str
    key: str
    version: Sequence[str]
    ingest: Callable[[DataFrame], IngestResult]
    layout: layouts.Layout


_PRODUCT_VERSION_COLUMNS = ("modified_at", *ARRIVAL_ORDER)
_NEXT_POS_EXPR = "coalesce(max(source_pos) + 1, 0) AS next_pos"

PRODUCTS_SPEC = CatalogSpec(
    "cdse_products",
    "product_id",
    _PRODUCT_VERSION_COLUMNS,
    ingest_products,
    layouts.PRODUCTS,
)
SCENES_SPEC = CatalogSpec(
    "landsat_scenes", "display_id", ARRIVAL_ORDER, ingest_scenes, layouts.SCENES
)


class StoredCatalog:
    """A workspace catalog table that retains all columns, with a layout optimized for searches.

    The ``change`` column records each row's origin: ``kept`` from the initial load, or ``inserted``
    or ``updated`` by a response. Merges only append their changes; ``table.compact`` then rewrites
    the affected monthly partitions.
    """

    def __init__(self, workspace: Workspace, kind: CatalogSpec):
        self.kind = kind
        self.table = workspace.table(
            kind.name, [kind.key], layouts.with_persisted_curve_key(kind.layout)
        )
        self.quarantine = workspace.table(
            f"{kind.name}_quarantine", ["response_id", "item_no"]
        )
        self._pos_after_load = None

    def load(self, listings: DataFrame) -> None:
        """Run the initial load from harvested listings, unless the catalog already exists.

        These rows get null ``ARRIVAL_ORDER`` columns, so a response takes precedence on a tie.
        """
        if self.table.exists():
            return
        types = ("timestamp", "bigint", "int")
        df = listings.withColumns(
            {n: lit(None).cast(t) for n, t in zip(ARRIVAL_ORDER, types)}
        )
        observation = Observation()
        latest = self._newest(df, "source_pos").observe(
            observation, expr(_NEXT_POS_EXPR)
        )
        self.table.overwrite(latest.withColumn("change", lit("kept")))
        # Spark reports no observed metrics for a plan that it has determined to be empty.
        if self.table.read().inputFiles():
            self._pos_after_load = observation.get["next_pos"]

    def merge(self, responses: DataFrame) -> None:
        """Upsert the records in ``responses`` that are newer than the stored ones.

        This is idempotent: merging the same responses again has no effect.
        """
        result = self.kind.ingest(responses)
        run_concurrently(
            responses.sparkSession,
            lambda: self.quarantine.upsert(result.quarantine),
            lambda: self._upsert(result.rows),
        )

    def _upsert(self, batch: DataFrame) -> None:
        """Upsert new and updated records, positioned after all existing rows in arrival order.

        Only existing rows with keys in the batch are shuffled. The next ``source_pos`` is saved as
        the table's ``note`` metadata.
        """
        key = self.kind.key
        updates = self._newest(batch)
        change_cols = {"change": lit("inserted")}
        next_pos = 0
        if self.table.exists():
            existing = self.table.read(broadcast_if_small(batch.select(key)))
            version = struct(*self.kind.version)
            old_version = col("held")
            old_partition = self._folder(existing).alias("held_in")
            existing = existing.select(key, version.alias("held"), old_partition)
            updates = updates.join(existing, key, "left").where(
                old_version.isNull() | (version > old_version)
            )
            change_cols = {
                "change": when(old_version.isNull(), "inserted").otherwise("updated"),
                PREVIOUS_PARTITION_COLUMN: when(old_version.isNull(), "").otherwise(
                    col("held_in")
                ),
            }
            next_pos_df = self.table.read().selectExpr(_NEXT_POS_EXPR)
            next_pos = (
                self.table.note() or self._pos_after_load or next_pos_df.first()[0]
            )
        updates = materialize(
            updates.withColumns(change_cols).select(*batch.columns, *change_cols)
        )
        source_pos = (col("position") + next_pos).alias("source_pos")
        numbered = number_rows(updates, [], ARRIVAL_ORDER)
        changes = numbered.select(source_pos, *batch.columns, *change_cols)
        self.table.upsert(changes, note=next_pos + updates.count())

    def _folder(self, existing: DataFrame) -> Column:
        """Return each existing row's partition directory, or null if the table is unpartitioned."""
        layout = self.table.layout
        is_partitioned = set(layout.partitions) <= set(existing.columns)
        return layout.folder() if is_partitioned else lit(None).cast("string")

    def _newest(self, df: DataFrame, *tie_breakers: str) -> DataFrame:
        latest = max_by(struct(*df.columns), struct(*self.kind.version, *tie_breakers))
        return df.groupBy(self.kind.key).agg(latest.alias("newest")).select("newest.*")
