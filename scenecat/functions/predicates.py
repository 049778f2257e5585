"""Row-level filter predicates for catalog searches and reports.

The two services treat bounds differently: they are exclusive in the Sentinel catalog and inclusive
in the Landsat catalog. A null value never satisfies a filter condition.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_size,
    coalesce,
    contains,
    exists,
    lit,
    when,
)

from scenecat.functions import names
from scenecat.functions.dates import utc_midnight
from scenecat.functions.evaluation import ColumnOrName, as_column

CLEAR_CLOUD_THRESHOLD = 20


def cdse_cloud_passes(cloud_cover: ColumnOrName, max_cc: ColumnOrName) -> Column:
    """Check that cloud cover is strictly below ``max_cc``; 100 excludes fully cloudy products."""
    return as_column(cloud_cover) < as_column(max_cc)


def cdse_time_passes(
    sensing_time: ColumnOrName, start: ColumnOrName, end: ColumnOrName
) -> Column:
    """Check that the sensing time is strictly between 00:00 UTC on ``start`` and on ``end``."""
    sensing_time = as_column(sensing_time)
    return (sensing_time > utc_midnight(start)) & (sensing_time < utc_midnight(end))


def landsat_cloud_passes(cloud_cover: ColumnOrName, max_cc: ColumnOrName) -> Column:
    """Check that cloud cover is in ``[0, max_cc]``; the catalog uses -1 for unknown values."""
    return as_column(cloud_cover).between(0, as_column(max_cc))


def landsat_date_passes(
    acquired: ColumnOrName, start: ColumnOrName, end: ColumnOrName
) -> Column:
    """Check that the acquisition date is between ``start`` and ``end``, inclusive."""
    return as_column(acquired).between(as_column(start), as_column(end))


def is_unrestricted(allowlist: ColumnOrName) -> Column:
    """Check whether an allowlist is null or empty, which allows all values."""
    return coalesce(array_size(allowlist), lit(0)) == 0


def matches_allowlist(value: Column, allowlist: ColumnOrName) -> Column:
    """Check whether an allowlist permits a value. Null entries match nothing."""
    return is_unrestricted(allowlist) | array_contains(allowlist, value).eqNullSafe(
        True
    )


def tile_passes(name: ColumnOrName, tile_list: ColumnOrName) -> Column:
    """Match a product name against ``tile_list`` by substring, so ``32TPS`` and ``T32T`` both work."""
    has_match = exists(tile_list, lambda tile: contains(name, tile))
    return is_unrestricted(tile_list) | has_match.eqNullSafe(True)


def orbit_passes(name: ColumnOrName, ron_list: ColumnOrName) -> Column:
    """Check whether ``ron_list`` allows a Sentinel-2 product's relative orbit."""
    return matches_allowlist(names.s2_field(name, "ron"), ron_list)


def pathrow_passes(display_id: ColumnOrName, pathrow_list: ColumnOrName) -> Column:
    """Check whether ``pathrow_list`` allows a Landsat scene's path/row."""
    return matches_allowlist(names.landsat_pathrow(display_id), pathrow_list)


def tier_passes(display_id: ColumnOrName, tier_list: ColumnOrName) -> Column:
    """Check whether ``tier_list`` allows a Landsat scene's tier."""
    return matches_allowlist(names.landsat_tier(display_id), tier_list)


def is_clear(cloud_cover: ColumnOrName = "cloud_cover") -> Column:
    """Check whether cloud cover is known and below ``CLEAR_CLOUD_THRESHOLD`` percent."""
    cloud_cover = as_column(cloud_cover)
    return (cloud_cover >= 0) & (cloud_cover < CLEAR_CLOUD_THRESHOLD)


def is_valid_cloud(cloud_cover: ColumnOrName = "cloud_cover") -> Column:
    """Check whether cloud cover is a valid percentage rather than an "unknown" sentinel value."""
    return as_column(cloud_cover).between(0, 100)


def size_or_null(size: ColumnOrName) -> Column:
    """Return the size in bytes, or null if unknown (null, zero or negative in the catalog)."""
    size = as_column(size)
    return when(size > 0, size)
