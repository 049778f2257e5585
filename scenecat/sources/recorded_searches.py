"""An offline host that replays search responses from the ``search_exchanges`` table."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    get,
    get_json_object,
    greatest,
    lit,
    regexp_extract_all,
    replace,
    struct,
    substring_index,
    to_json,
    url_decode,
    when,
)

from scenecat.functions.evaluation import once
from scenecat.functions.geometry import BBOX_COLUMNS, WINDOW_COLUMNS
from scenecat.missions import CDSE, M2M
from scenecat.operators import skew
from scenecat.session import materialize
from scenecat.sinks.hosts import RecordedHost, with_replies
from scenecat.sinks.http import CDSE_SEARCH_URL, M2M_SEARCH_URL

_REQUEST_COLUMNS = (
    "service",
    "target",
    "tile",
    "date_start",
    "date_end",
    "max_cc",
    "page_offset",
)

# Recorded bounding boxes are accurate to within this many degrees.
BOX_TOLERANCE = 1e-4


class RecordedSearches(RecordedHost):
    """Parses each request from its URL or payload and replays the matching recorded responses."""

    def prepare(self, manifest: DataFrame) -> DataFrame:
        """Attach the recorded attempts to each request; unrecorded requests get none.

        The join key is the non-spatial arguments plus the west edge, bucketed by whole degree.
        Recordings outside the requested range of page offsets are filtered out at the scan.
        """
        base_url = substring_index("source_ref", "?", 1)
        request = when(base_url == CDSE_SEARCH_URL, _parse_sentinel_request()).when(
            base_url == M2M_SEARCH_URL, _parse_landsat_request()
        )
        degree_buckets = (
            f"sequence(floor(west - {BOX_TOLERANCE}D), floor(west + {BOX_TOLERANCE}D))"
        )
        url = when(base_url == CDSE_SEARCH_URL, url_decode("source_ref"))
        requests = manifest.withColumn("url", once(url)).withColumn(
            "request", once(request)
        )
        requests = materialize(requests.select("rel_path", "request.*"))
        requests = requests.selectExpr("*", f"explode({degree_buckets}) degree")
        aggregates = (
            F.sum(skew.estimate_row_bytes(requests)),
            F.min("offset"),
            F.max("offset"),
        )
        size_bytes, min_offset, max_offset = (
            value or 0 for value in requests.agg(*aggregates).first()
        )
        recorded = self._replies.where(
            col("page_offset").between(min_offset, max_offset)
        ).select(
            _serialize_arguments(*map(col, _REQUEST_COLUMNS)).alias("arguments"),
            floor("xmin").alias("degree"),
            *BBOX_COLUMNS,
            col("exchange_id").alias("attempt"),
            "http_status",
            col("body").cast("binary"),
        )
        edge_diffs = (
            F.abs(col(bbox_col) - col(window_col))
            for bbox_col, window_col in zip(BBOX_COLUMNS, WINDOW_COLUMNS)
        )
        candidates = skew.many_to_many_join(
            recorded, requests, ["arguments", "degree"], size_bytes
        )
        return with_replies(
            manifest,
            candidates.where(greatest(*edge_diffs) <= BOX_TOLERANCE),
            "rel_path",
        )


def _serialize_arguments(*arguments: Column) -> Column:
    return to_json(array(*(argument.cast("string") for argument in arguments)))


def _request(bbox: Iterable[Column], *arguments: Column) -> Column:
    window = (
        edge.try_cast("double").alias(name) for edge, name in zip(bbox, WINDOW_COLUMNS)
    )
    offset = (
        arguments[_REQUEST_COLUMNS.index("page_offset")].try_cast("int").alias("offset")
    )
    return struct(_serialize_arguments(*arguments).alias("arguments"), offset, *window)


def _parse_sentinel_request() -> Column:
    def extract_from_url(pattern: str, group: int = 1) -> Column:
        return get(regexp_extract_all("url", lit(pattern), group), 0)

    bbox_pattern = r"POLYGON \(\(([^ ,]+) ([^ ,]+),[^,]+, ([^ ,]+) ([^ ,]+),"
    return _request(
        (extract_from_url(bbox_pattern, group) for group in range(1, 5)),
        lit(CDSE),
        extract_from_url("(?:Collection/Name|StringAttribute/Value) eq '([^']*)'"),
        replace(extract_from_url(r"(?s)contains\(Name,'(.*)'\)"), lit("''"), lit("'")),
        extract_from_url(r"ContentDate/Start gt ([\d-]+)T00:00:00"),
        extract_from_url(r"ContentDate/Start lt ([\d-]+)T00:00:00"),
        extract_from_url(r"DoubleAttribute/Value lt (-?\d+)"),
        extract_from_url(r"&\$skip=(\d+)\z"),
    )


def _parse_landsat_request() -> Column:
    def extract_from_payload(path: str) -> Column:
        return get_json_object("payload", f"$.{path}")

    return _request(
        (
            extract_from_payload(f"sceneFilter.spatialFilter.{corner}.{axis}")
            for corner in ("lowerLeft", "upperRight")
            for axis in ("longitude", "latitude")
        ),
        lit(M2M),
        extract_from_payload("datasetName"),
        lit(None),
        extract_from_payload("sceneFilter.acquisitionFilter.start"),
        extract_from_payload("sceneFilter.acquisitionFilter.end"),
        extract_from_payload("sceneFilter.cloudCoverFilter.max"),
        extract_from_payload("startingNumber").try_cast("int") - 1,
    )
