"""UTC date arithmetic and strict date parsing, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    regexp_extract,
    regexp_replace,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from scenecat.functions.evaluation import ColumnOrName

SECONDS_PER_DAY = 86_400

_ISO_DATE = r"\d{4}-\d\d-\d\d"
_ISO_TIME = r"[T ]\d\d:\d\d(:\d\d(\.\d+)?)?"
_ISO_ZONE = r"(Z|[+-]\d\d(:?\d\d)?)"


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")


def utc_midnight(date: ColumnOrName) -> Column:
    """Return the timestamp of 00:00 UTC on a date."""
    return timestamp_seconds(unix_date(date).cast("long") * SECONDS_PER_DAY)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset; null if invalid."""
    with_zone = (
        when(text.rlike(rf"^{_ISO_DATE}{_ISO_TIME}{_ISO_ZONE}\z"), text)
        .when(text.rlike(rf"^{_ISO_DATE}{_ISO_TIME}\z"), concat(text, lit("Z")))
        .when(text.rlike(rf"^{_ISO_DATE}\z"), concat(text, lit("T00:00:00Z")))
    )
    with_seconds = regexp_replace(with_zone, r"([T ]\d\d:\d\d)(?!:)", "$1:00")
    return with_seconds.try_cast("timestamp")


def parse_date(text: Column) -> Column:
    """Text that is exactly a real year-month-day date, padded or not; otherwise null."""
    return when(text.rlike(r"^(?!0000)\d{4}-\d\d?-\d\d?\z"), text).try_cast("date")


def parse_date_prefix(text: Column) -> Column:
    """Parse the leading YYYY-MM-DD date of a string; null if there is none."""
    return regexp_extract(text, f"^{_ISO_DATE}", 0).try_cast("date")
