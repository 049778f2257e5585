"""Parse fields and build archive paths from Sentinel product names and Landsat display ids.

A *token* is an underscore-delimited part of a name, indexed from 0. Empty tokens are counted, and
no trimming or case folding is applied.

    <mission>_<level>_<sensing time>_<baseline>_<orbit>_<tile>_<processing time>.SAFE
    <satellite>_<level>_<pathrow>_<acquired>_<processed>_<collection>_<tier>

The functions take column names. They use ``substring_index``, which works on the raw bytes
and is several times faster than splitting a name into an array.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit, substring_index, try_element_at

from scenecat.functions.evaluation import ColumnOrName
from scenecat.missions import ORDER_LABEL_PREFIX, SENSOR_DATASETS

# The leading tokens of a Sentinel-2 name, in order. "ron" is the relative orbit number.
S2_FIELDS = ("mission", "level", "sensing_token", "baseline", "ron", "tile")


def _tokens(name: str, first: int, last: int) -> str:
    """Build SQL for the substring from token ``first`` through ``last``, assuming both exist."""
    return f"substring_index(substring_index({name}, '_', {last + 1}), '_', {first - last - 1})"


def _has_tokens_sql(name: str, count: int) -> str:
    return (
        f"substring_index({name}, '_', {count - 1}) != {name}" if count > 1 else "true"
    )


def _when_has_tokens(name: str, count: int, value_sql: str) -> Column:
    return expr(f"if({_has_tokens_sql(name, count)}, {value_sql}, NULL)")


def token(name: str, index: int) -> Column:
    """Return the token at ``index``, or null if the name has too few tokens."""
    return _when_has_tokens(name, index + 1, _tokens(name, index, index))


def has_tokens(name: str, count: int) -> Column:
    """Check whether a name has at least ``count`` tokens."""
    return expr(_has_tokens_sql(name, count))


def file_name(path: str) -> Column:
    """Return the part of a path after its last slash."""
    return substring_index(path, "/", -1)


def s2_well_formed(name: str) -> Column:
    """Check whether a product name has all tokens up to and including the tile."""
    return has_tokens(name, len(S2_FIELDS))


def s2_field(name: str, field: str) -> Column:
    """Extract the raw value of one of ``S2_FIELDS`` from a product name."""
    return token(name, S2_FIELDS.index(field))


def s2_scene_key(name: str) -> Column:
    """Build the key shared by all versions of a scene: mission, level, sensing time, orbit, tile."""
    key = f"concat_ws('_', {_tokens(name, 0, 2)}, {_tokens(name, 4, 5)})"
    return _when_has_tokens(name, len(S2_FIELDS), key)


def s2_acquisition_key(name: str) -> Column:
    """Build the key shared by both levels of a scene: mission, sensing time, orbit, tile."""
    key = f"concat_ws('_', {_tokens(name, 0, 0)}, {_tokens(name, 2, 2)}, {_tokens(name, 4, 5)})"
    return _when_has_tokens(name, len(S2_FIELDS), key)


def s2_archive_path(name: str) -> Column:
    """Build ``Sentinel2/<tile>/<name>`` with ``.zip`` replacing ``.SAFE``; null if malformed."""
    folder = f"nullif({_tokens(name, 5, 5)}, '')"
    file = f"replace({name}, '.SAFE', '.zip')"
    return _when_has_tokens(
        name, len(S2_FIELDS), f"concat_ws('/', 'Sentinel2', {folder}, {file})"
    )


def landsat_well_formed(display_id: str) -> Column:
    """Check whether a display id has all tokens up to and including the path/row."""
    return has_tokens(display_id, 3)


def landsat_satellite(display_id: str) -> Column:
    """Extract the sensor code, such as ``LC08``."""
    return substring_index(display_id, "_", 1)


def landsat_pathrow(display_id: str) -> Column:
    """Extract the path/row as a string to preserve leading zeros; null for a malformed id."""
    return token(display_id, 2)


def landsat_tier(display_id: str) -> Column:
    """Extract the quality tier: ``T1``, ``T2`` or the provisional ``RT``."""
    return substring_index(display_id, "_", -1)


def landsat_acquisition(display_id: str) -> dict[str, Column]:
    """Return the key columns shared by all processed versions of a Landsat scene."""
    return {
        "satellite": landsat_satellite(display_id),
        "pathrow": landsat_pathrow(display_id),
        "date_token": token(display_id, 3),
    }


def landsat_archive_path(display_id: str) -> Column:
    """Build ``Landsat/<satellite>/<pathrow>/<display id>.tar``; null for a malformed id."""
    folders = f"'Landsat', {_tokens(display_id, 0, 0)}, {_tokens(display_id, 2, 2)}"
    return _when_has_tokens(
        display_id, 3, f"concat_ws('/', {folders}, {display_id} || '.tar')"
    )


def sensor_dataset(satellite: ColumnOrName) -> Column:
    """Look up the dataset that holds a sensor's scenes; null for an unsupported sensor."""
    map_entries = ", ".join(
        f"'{sensor}', '{dataset}'" for sensor, dataset in SENSOR_DATASETS.items()
    )
    return try_element_at(expr(f"map({map_entries})"), satellite)


def order_label(satellite: ColumnOrName) -> Column:
    """Build the label used when placing orders for a sensor's scenes."""
    return concat(lit(ORDER_LABEL_PREFIX), satellite)
