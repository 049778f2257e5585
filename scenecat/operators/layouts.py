"""Storage layouts and partition pruning for the catalogs and the inventory.

Catalogs are partitioned by ``shelf`` (the collection or dataset a row is searched by) and month.
Within a partition, rows are sorted along a Hilbert curve, so each row group covers a compact area
and Parquet statistics let searches elsewhere skip it. The inventory is hash-bucketed by archive
and sorted by archive and path.

The pruning functions also accept tables that do not use these layouts.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    greatest,
    least,
    lit,
    nullif,
    sequence,
    struct,
    trunc,
    when,
)

from scenecat import missions
from scenecat.functions import geometry
from scenecat.functions.dates import utc_date
from scenecat.functions.evaluation import ColumnOrName
from scenecat.functions.geometry import WINDOW_COLUMNS
from scenecat.functions.hilbert import hilbert_key
from scenecat.operators.catalog import with_footprint_box
from scenecat.operators.runtime_filter import build_key_filter

SHELF, MONTH, BUCKET = PARTITION_COLUMNS = ("shelf", "shelf_month", "archive_bucket")
CURVE_KEY = "curve_key"

ARCHIVE_BUCKETS = 64
ROW_GROUP_ROWS = 16_384

# Dates outside these years are clamped to the first or last month to bound the partition count.
_YEARS = (1970, 2069)

# Boxes spanning more degrees than this are sorted separately to keep row group statistics tight.
_MAX_LOCAL_SPAN = 20

# Searches centred in the same grid cell of this many degrees are pushed down as one bounding box.
_REGION_SPAN = 45

_PAGES_PER_GROUP = 16


class Layout(NamedTuple):
    """A table's partitioning and sort order. ``derive`` adds the columns these require.

    The ``partitions`` columns must be low-cardinality, non-null and safe to use in directory names.
    """

    partitions: Sequence[str]
    derive: Callable[[DataFrame], DataFrame]
    order: Callable[[], list[Column]]
    rows_per_group: int = ROW_GROUP_ROWS

    def writer(self, derived_df: DataFrame, rewriting: bool = False) -> DataFrameWriter:
        """Return a writer that range-partitions rows, so many tasks can write a large partition.

        Sampling the range boundaries evaluates the input once or twice more. When ``rewriting``
        partitions that already use this layout, rows are rebalanced by the partition columns
        instead, and adaptive query execution splits large partitions.
        """
        sort_keys = {f"_order_{i}": key for i, key in enumerate(self.order())}
        sort_columns = [*self.partitions, *sort_keys]
        with_sort_keys = derived_df.withColumns(sort_keys)
        if rewriting:
            repartitioned = with_sort_keys.hint("rebalance", *self.partitions)
        else:
            repartitioned = with_sort_keys.repartitionByRange(*sort_columns)
        parquet_options = {
            "parquet.block.row.count.limit": self.rows_per_group,
            "parquet.page.row.count.limit": max(
                self.rows_per_group // _PAGES_PER_GROUP, 100
            ),
        }
        sorted_df = repartitioned.sortWithinPartitions(*sort_columns).drop(*sort_keys)
        return sorted_df.write.partitionBy(*self.partitions).options(**parquet_options)

    def folder(self) -> Column:
        """Return the relative partition path of each row produced by ``derive``."""
        return concat_ws(
            "/", *(concat(lit(f"{name}="), name) for name in self.partitions)
        )


def _with_product_partitions(products: DataFrame) -> DataFrame:
    collection_partition = _collection_partition(
        product_type=missions.SEARCHABLE_PRODUCT_TYPES,
        collection=missions.SEARCHABLE_COLLECTIONS,
    )
    partition_columns = {
        SHELF: collection_partition,
        MONTH: _month_partition(utc_date("sensing_time")),
    }
    return with_footprint_box(products).withColumns(partition_columns)


def _with_scene_partitions(scenes: DataFrame) -> DataFrame:
    return scenes.withColumns(
        {
            SHELF: _collection_partition(dataset=missions.DATASETS),
            MONTH: _month_partition("acquired"),
        }
    )


def _spatial_sort_keys() -> list[Column]:
    is_local = expr(
        f"(greatest(xmax - xmin, ymax - ymin) <= {_MAX_LOCAL_SPAN}) IS TRUE"
    )
    return [
        is_local,
        hilbert_key("(xmin + xmax) / 2", "(ymin + ymax) / 2"),
        col("source_pos"),
    ]


def _with_bucket(files: DataFrame) -> DataFrame:
    return files.withColumn(
        BUCKET, expr(f"int(pmod(xxhash64(outdir), {ARCHIVE_BUCKETS}))")
    )


PRODUCTS = Layout((SHELF, MONTH), _with_product_partitions, _spatial_sort_keys)
SCENES = Layout((SHELF, MONTH), _with_scene_partitions, _spatial_sort_keys)
INVENTORY = Layout((BUCKET,), _with_bucket, lambda: [col("outdir"), col("rel_path")])


def with_persisted_curve_key(layout: Layout) -> Layout:
    """Return a catalog layout that stores ``CURVE_KEY``, so rewrites do not recompute it."""

    def derive(df: DataFrame) -> DataFrame:
        _, curve_key, _ = _spatial_sort_keys()
        # The key reads as null in partitions that were written without it.
        curve_key = (
            coalesce(CURVE_KEY, curve_key) if CURVE_KEY in df.columns else curve_key
        )
        return layout.derive(df).withColumn(CURVE_KEY, curve_key)

    def order() -> list[Column]:
        is_local, _, source_pos = _spatial_sort_keys()
        return [is_local, col(CURVE_KEY), source_pos]

    return layout._replace(derive=derive, order=order)


def prune_catalog(
    catalog: DataFrame, searches: DataFrame, collection_col: str
) -> DataFrame:
    """Prune a stored catalog to the collections, months and regions that ``searches`` can match.

    ``collection_col`` is the column of ``searches`` that names the collection or dataset. The
    predicates use literals, which enables partition pruning and row group skipping. Their size is
    bounded by the number of months and regions.
    """
    if SHELF not in catalog.columns:
        return catalog
    month_range = sequence(
        _month_partition("date_start"),
        _month_partition("date_end"),
        expr("INTERVAL 1 MONTH"),
    )
    search_months = searches.withColumn(MONTH, explode(month_range))
    region_keys = (
        expr(
            f"floor(least(greatest(({low} + {high}) / 2, -180), 180) / {_REGION_SPAN})"
        )
        for low, high in (("west", "east"), ("south", "north"))
    )
    periods = collect_set(struct(collection_col, MONTH)).alias("periods")
    regions = (
        search_months.groupBy(*region_keys)
        .agg(periods, *geometry.bbox_aggregates(WINDOW_COLUMNS))
        .collect()
    )

    months_by_collection = {}
    spatial_filter = lit(False)
    partition_filter = lit(False)
    for region in regions:
        spatial_filter |= geometry.bbox_intersects(region)
        for collection, month in region.periods:
            months_by_collection.setdefault(collection, set()).add(month)
    for collection, months in months_by_collection.items():
        month_literals = ", ".join(f"DATE '{month}'" for month in sorted(months))
        partition_filter |= col(SHELF).contains(collection) & expr(
            f"{MONTH} IN ({month_literals})"
        )
    return catalog.where(partition_filter).where(spatial_filter).drop(SHELF, MONTH)


def prune_inventory(inventory: DataFrame, searches: DataFrame) -> DataFrame:
    """Prune the inventory at scan time to the archives referenced by ``searches``.

    With many archives the filter is approximate, so files from a few other archives may remain.
    """
    archives = searches.select("outdir").dropna()
    if BUCKET in inventory.columns:
        buckets = _with_bucket(archives).agg(collect_set(BUCKET)).first()[0]
        inventory = inventory.where(col(BUCKET).isin(buckets)).drop(BUCKET)
    return inventory.where(build_key_filter(archives))


def _collection_partition(**searchable_values: Sequence[str]) -> Column:
    """Build the partition value from a row's searchable names; there is almost always just one."""
    names = (
        when(col(name).isin(*values), col(name))
        for name, values in searchable_values.items()
    )
    return coalesce(nullif(concat_ws(".", *names), lit("")), lit("other"))


def _month_partition(date_col: ColumnOrName) -> Column:
    min_month = expr(f"DATE '{_YEARS[0]}-01-01'")
    max_month = expr(f"DATE '{_YEARS[1]}-12-01'")
    return trunc(least(greatest(date_col, min_month), max_month), "month")
