"""Spatial join of bounding boxes to query windows, as an equi-join on grid cell and time period."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from scenecat.functions import geometry
from scenecat.functions.evaluation import once
from scenecat.functions.geometry import BBOX_COLUMNS, WINDOW_COLUMNS
from scenecat.operators import skew
from scenecat.operators.runtime_filter import build_bloom_filter
from scenecat.session import materialize

# Cell sizes in degrees. A window uses the finest grid on which it spans at most three cells per
# side, so a global search produces no more rows than a local one. The first size suits scenes,
# which are one or two degrees across; the finer sizes separate land parcels.
CELL_SIZES = (4.0, 32.0, 512.0)
FINE_CELL_SIZES = (2.0**-10, 2.0**-7, 2.0**-4, 0.5, *CELL_SIZES)

PERIOD_DAYS = 32

# Dates are clamped to this range, which bounds the number of periods per window.
_DATE_BOUNDS = ("DATE '1970-01-01'", "DATE '2070-01-01'")

# Wildcard period for a window that is indexed once per cell, regardless of its dates.
_ANY_PERIOD = -1

# In a shuffle join, an item up to this many degrees across maps to a single cell per grid.
_SHUFFLE_MARGIN = CELL_SIZES[0] / 2

_CELL_COLUMNS = ("cell_size", "cell_x", "cell_y")


class _Index(NamedTuple):
    """Grid index of query windows.

    ``cells`` holds the windows exploded by grid cell. ``reach`` holds the index statistics: the
    cell sizes in use (``grids``), the estimated size (``bytes``) and the extent (``BBOX_COLUMNS``).

    Each window's cells extend ``margin`` degrees to its west and south. An item can therefore be
    shrunk by the same margin on its east and north, and still share a cell with every window that
    it intersects.
    """

    cells: DataFrame
    reach: Row
    margin: float

    @classmethod
    def of(cls, cells: DataFrame, margin: float = 0.0) -> "_Index":
        stats = cells.agg(
            sort_array(collect_set("cell_size")).alias("grids"),
            coalesce(F.sum(skew.estimate_row_bytes(cells)), lit(0)).alias("bytes"),
            *geometry.bbox_aggregates(WINDOW_COLUMNS),
        )
        return cls(cells, stats.first(), margin)

    @property
    def fits_broadcast(self) -> bool:
        return self.reach.bytes <= skew.MAX_BROADCAST_BYTES

    @property
    def meets_here(self) -> Column:
        """Intersection predicate. To avoid duplicates, only the south-west shared cell matches."""
        west, south, _, _ = _expand_window_sql(self.margin)
        return expr(
            f"""xmin <= east AND west <= xmax AND ymin <= north AND south <= ymax
            AND cell_x = {_cell_index_sql(f"greatest(xmin, {west})", 180)}
            AND cell_y = {_cell_index_sql(f"greatest(ymin, {south})", 90)}"""
        )

    def visits(self, items: DataFrame, finest: Column | float = 0.0) -> DataFrame:
        """Explode items into one probe row per cell of each indexed grid, down to size ``finest``."""
        cell_sizes = lit(self.reach.grids).cast("array<double>")
        in_extent = items.where(geometry.bbox_intersects(self.reach))
        per_grid = in_extent.withColumn("cell_size", explode(cell_sizes))
        return _explode_cells(
            per_grid.where(col("cell_size") >= finest), _shrink_box_sql(self.margin)
        )

    def join(self, probes: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Join probe rows to the index, returning each intersecting item-window pair once."""
        pairs = skew.many_to_many_join(
            probes, self.cells, [*_CELL_COLUMNS, *keys], self.reach.bytes
        )
        return pairs.where(self.meets_here).drop(*_CELL_COLUMNS)


def box_join(
    items: DataFrame,
    windows: DataFrame,
    keys: Sequence[str] = (),
    day: str | None = None,
) -> DataFrame:
    """Return one row per item and window that match on ``keys`` and whose boxes intersect or touch.

    ``items`` is the large side; it has ``BBOX_COLUMNS`` and is scanned once. ``windows`` has
    ``WINDOW_COLUMNS`` and is evaluated up front for statistics, so materialize it if it is
    expensive to compute. If ``day`` names a date column of the items, that date must also be
    between the window's ``date_start`` and ``date_end``, inclusive.
    """
    windows = windows.withColumn(
        "cell_size", _select_cell_size(WINDOW_COLUMNS, CELL_SIZES)
    )
    if day is None:
        index = _Index.of(_explode_cells(windows, WINDOW_COLUMNS))
        return index.join(index.visits(items), keys)
    index, probes = _build_period_index(items, windows, keys, day)
    pairs = index.join(probes, [*keys, "period"])
    return pairs.where(f"{day} BETWEEN date_start AND date_end").drop("period")


def find_intersecting_boxes(
    boxes: DataFrame, id_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Return each pair of distinct IDs whose boxes intersect, as ``id_col`` < ``other``.

    Each pair is matched on the grid of its larger box, so densely clustered small boxes are
    compared only with their near neighbours.
    """
    windows = boxes.select(*keys, id_col, *BBOX_COLUMNS).toDF(
        *keys, "other", *WINDOW_COLUMNS
    )
    windows = windows.withColumn(
        "cell_size", _select_cell_size(WINDOW_COLUMNS, FINE_CELL_SIZES)
    )
    index = _Index.of(_explode_cells(windows, WINDOW_COLUMNS))
    pairs = index.join(
        index.visits(boxes, finest=_select_cell_size(BBOX_COLUMNS, FINE_CELL_SIZES)),
        keys,
    )
    ordered_ids = (
        least(id_col, "other").alias(id_col),
        greatest(id_col, "other").alias("other"),
    )
    return pairs.where(col(id_col) != col("other")).select(*ordered_ids).distinct()


def period(day: str) -> Column:
    """Return the number of the ``PERIOD_DAYS``-day period that contains a date."""
    min_date, max_date = _DATE_BOUNDS
    return expr(
        f"unix_date(least(greatest({day}, {min_date}), {max_date})) DIV {PERIOD_DAYS}"
    )


def periods(start_col: str, end_col: str) -> Column:
    """Explode a date range into the periods that it overlaps."""
    return explode(sequence(period(start_col), period(end_col)))


def _build_period_index(
    items: DataFrame, windows: DataFrame, keys: Sequence[str], day: str
) -> tuple[_Index, DataFrame]:
    """Build the window index and the items' probe rows, choosing a layout that minimizes shuffle.

    No items are shuffled if the index can be broadcast, in either its full or its compact form.
    Otherwise items probe as few grids and cells as possible, and a Bloom filter drops the probes
    whose cell has no window in the same period.
    """
    period_windows = windows.withColumn("period", periods("date_start", "date_end"))
    index = _Index.of(_explode_cells(period_windows, WINDOW_COLUMNS))
    if index.fits_broadcast:
        return index, index.visits(items).withColumn("period", period(day))
    if index := _build_compact_index(windows, keys):
        period_or_wildcard = explode(array(period(day), lit(_ANY_PERIOD)))
        return index, index.visits(items).withColumn("period", period_or_wildcard)

    cells = _explode_cells(
        _consolidate_grids(period_windows), _expand_window_sql(_SHUFFLE_MARGIN)
    )
    index = _Index.of(cells, _SHUFFLE_MARGIN)
    key_hash = xxhash64(
        *_CELL_COLUMNS, "period", *(col(key).cast("string") for key in keys)
    )
    in_index = build_bloom_filter(cells.select(key_hash.alias("_slot")))
    probes = index.visits(items).withColumn("period", period(day))
    filtered_probes = (
        probes.withColumn("_slot", once(key_hash)).where(in_index).drop("_slot")
    )
    return index, _prune_coarse_probes(filtered_probes, index, key_hash, day)


def _prune_coarse_probes(
    probes: DataFrame, index: _Index, key_hash: Column, day: str
) -> DataFrame:
    """Drop coarse-grid probes that match no window, if the coarse windows can be broadcast.

    Otherwise a few large windows would shuffle an extra copy of every item in their large cells.
    A single row with a null ``_slot`` represents the finest grid, so all of its probes are kept.
    """
    is_coarse = col("cell_size") > CELL_SIZES[0]
    extent = (
        when(is_coarse, col(n)).alias(n)
        for n in (*WINDOW_COLUMNS, "date_start", "date_end")
    )
    coarse_windows = index.cells.select(
        when(is_coarse, key_hash).alias("_slot"), *extent
    )
    coarse_windows = materialize(coarse_windows.distinct())
    if skew.measure_bytes(coarse_windows) > skew.MAX_BROADCAST_BYTES:
        return probes
    intersects = index.meets_here & expr(f"{day} BETWEEN date_start AND date_end")
    key_matches = when(is_coarse, key_hash).eqNullSafe(col("_slot"))
    return probes.join(
        broadcast(coarse_windows), key_matches & (~is_coarse | intersects), "left_semi"
    )


def _build_compact_index(windows: DataFrame, keys: Sequence[str]) -> _Index | None:
    """Build an index that splits only hot cells by period; return None if too large to broadcast."""
    cells = _explode_cells(windows, WINDOW_COLUMNS)
    if not _Index.of(cells).fits_broadcast:
        return None
    is_hot_cell = col("_windows") > skew.PARTNERS_PER_LANE
    window_periods = sequence(period("date_start"), period("date_end"))
    index_period = explode(
        when(is_hot_cell, window_periods).otherwise(array(lit(_ANY_PERIOD)))
    )
    with_counts = skew.with_group_stats(
        cells, [*_CELL_COLUMNS, *keys], _windows=F.count("*")
    )
    index = _Index.of(
        materialize(with_counts).withColumn("period", index_period).drop("_windows")
    )
    return index if index.fits_broadcast else None


def _consolidate_grids(windows: DataFrame) -> DataFrame:
    """Reassign the windows of sparse grids to the finest grid.

    A grid is sparse if its windows would cover no more cells on the finest grid than the windows
    already there. Each grid eliminated removes one copy of the items from the shuffle.
    """
    finest = CELL_SIZES[0]
    x_cells, y_cells = (
        expr(f"abs({_cell_index_sql(high, limit)} - {_cell_index_sql(low, limit)}) + 1")
        for low, high, limit in (("west", "east", 180), ("south", "north", 90))
    )
    regridded = windows.withColumnRenamed("cell_size", "_grid").withColumn(
        "cell_size", lit(finest)
    )
    by_grid = regridded.where(geometry.has_bbox(WINDOW_COLUMNS)).groupBy("_grid")
    cell_counts = dict(by_grid.agg(F.sum(x_cells * y_cells)).collect())
    sparse_grids = [
        grid
        for grid, count in cell_counts.items()
        if count <= cell_counts.get(finest, 0)
    ]
    size = col("cell_size")
    return windows.withColumn(
        "cell_size", when(size.isin(sparse_grids), finest).otherwise(size)
    )


def _select_cell_size(bbox: Sequence[str], sizes: Sequence[float]) -> Column:
    west, south, east, north = bbox
    span = f"greatest(abs({east} - {west}), abs({north} - {south}))"
    when_clauses = " ".join(
        f"WHEN {span} <= {2 * size}D THEN {size}D" for size in sizes[:-1]
    )
    return expr(f"CASE {when_clauses} ELSE {sizes[-1]}D END")


def _expand_window_sql(margin: float) -> Sequence[str]:
    """Return SQL for ``WINDOW_COLUMNS`` expanded by ``margin`` to the west and south."""
    return (
        (f"west - {margin}D", f"south - {margin}D", "east", "north")
        if margin
        else WINDOW_COLUMNS
    )


def _shrink_box_sql(margin: float) -> Sequence[str]:
    """Return SQL for ``BBOX_COLUMNS`` shrunk by ``margin`` on the east and north.

    A box smaller than the margin collapses to its south-west corner.
    """
    upper_bounds = (f"greatest({axis}min, {axis}max - {margin}D)" for axis in "xy")
    return ("xmin", "ymin", *upper_bounds) if margin else BBOX_COLUMNS


def _explode_cells(df: DataFrame, bbox: Sequence[str]) -> DataFrame:
    west, south, east, north = bbox
    return df.where(geometry.has_bbox(bbox)).selectExpr(
        "*",
        f"explode(sequence({_cell_index_sql(west, 180)}, {_cell_index_sql(east, 180)})) AS cell_x",
        f"explode(sequence({_cell_index_sql(south, 90)}, {_cell_index_sql(north, 90)})) AS cell_y",
    )


def _cell_index_sql(coordinate: str, limit: int) -> str:
    """Return SQL for a coordinate's cell index, clamping out-of-range values to the edge cells."""
    return f"int((least(greatest({coordinate}, -{limit}D), {limit}D) + {limit}) / cell_size)"
