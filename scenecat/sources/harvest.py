"""Run searches against the live catalogs, paginating past the result caps to fetch every item.

A *query* (``question_id``) is one search for one tile or dataset over the time range
``[since, until)``, in epoch seconds for the Sentinel catalog and epoch days for Landsat. All
queries are paginated in parallel. The Sentinel catalog limits the page offset, so a query that
exceeds the limit is split into shorter time ranges.

Where there is no offset limit, long queries prefetch: they request a *run* of pages at once, from
``skip`` to ``last_skip``, expecting ``stride`` items per page. The run length equals ``streak``,
the number of consecutive same-size pages before it, so the number of passes is logarithmic in the
page count. A prefetched page is kept only if sequential pagination would have requested it too.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    ceil,
    coalesce,
    col,
    concat_ws,
    date_format,
    explode,
    expr,
    format_string,
    get_json_object,
    greatest,
    least,
    lit,
    posexplode_outer,
    replace,
    sequence,
    sha2,
    size,
    struct,
    to_json,
    unix_date,
    unix_seconds,
    url_encode,
    when,
)

from scenecat import missions
from scenecat.functions import geometry, predicates
from scenecat.functions.dates import utc_midnight
from scenecat.functions.geometry import WINDOW_COLUMNS
from scenecat.missions import CDSE, M2M, RESULT_CAPS
from scenecat.operators.criteria import filter_accepted
from scenecat.operators.landsat_search import with_datasets
from scenecat.operators.skew import broadcast_if_small, lookup, measure_bytes
from scenecat.session import materialize
from scenecat.sinks.http import CDSE_SEARCH_URL, M2M_SEARCH_URL
from scenecat.sources.responses import parse_bodies
from scenecat.sources.services import MESSAGE_FIELDS, ServiceClient

# Maximum page offset ($skip) that the Sentinel catalog accepts.
MAX_CDSE_SKIP = 10_000

_SUBRANGES_PER_SPLIT = 16

# A query starts prefetching after this many consecutive pages of the same size.
_MIN_PAGES_PER_RUN = 4

# OData filter clause templates for the Sentinel catalog.
_COLLECTION_FILTER = "Collection/Name eq '%s'"
_ATTRIBUTE_FILTER = (
    "Attributes/OData.CSC.{0}/any(a:a/Name eq '{1}' and a/OData.CSC.{0}/Value {2})"
)
_AREA_FILTER = "OData.CSC.Intersects(area=geography'SRID=4326;%s')"
_START_DATE_FILTER = "ContentDate/Start gt %sT00:00:00.000Z"
_TIME_RANGE_FILTER = "ContentDate/Start ge %s and ContentDate/Start lt %s"
_NAME_FILTER = "contains(Name,'%s')"

_SEARCH_COLUMNS = ("search_id", "service")
_QUERY_COLUMNS = (
    "service",
    "target",
    *WINDOW_COLUMNS,
    "max_cc",
    "tile",
    "date_start",
    "since",
    "until",
)


class Harvest(NamedTuple):
    """The accepted ``searches``, the search-to-query mapping (``asked``) and the fetched ``pages``.

    A successful page has its item ``ids``. A failed page has an ``error`` and ends its query.
    """

    searches: DataFrame
    asked: DataFrame
    pages: DataFrame

    @property
    def responses(self) -> DataFrame:
        """The successful pages as ``search_responses`` rows."""
        columns = (
            "response_id",
            "service",
            "target",
            "received_at",
            "http_status",
            "body",
        )
        return self.pages.where("error IS NULL").select(*columns)

    @property
    def search_pages(self) -> DataFrame:
        """The mapping from each search to its ``responses``."""
        return (
            self._per_search("response_id", "error")
            .where("error IS NULL")
            .drop("error")
        )

    @property
    def failures(self) -> DataFrame:
        """The failed pages of each search, with their ``error``."""
        return self._per_search("error").where("error IS NOT NULL")

    @property
    def totals(self) -> DataFrame:
        """Per-search counts of successful pages and distinct items, plus ``complete`` and ``error``.

        ``error`` is the lexicographically smallest error message returned by the service.
        """
        pages = self._per_search("error", "message", "ids")
        items = pages.select("*", posexplode_outer("ids").alias("item_no", "id"))
        combined = items.unionByName(self.searches, allowMissingColumns=True)
        is_successful_page = (
            "page_offset IS NOT NULL AND error IS NULL AND coalesce(item_no, 0) = 0"
        )
        return combined.groupBy(*_SEARCH_COLUMNS).agg(
            expr(f"count_if({is_successful_page}) AS page_count"),
            expr("count(DISTINCT id) AS item_count"),
            expr("count(error) = 0 AS complete"),
            expr("min(message) AS error"),
        )

    def _per_search(self, *columns: str) -> DataFrame:
        page_columns = ("question_id", "target", "tile", "skip AS page_offset")
        joined = lookup(
            self.asked, self.pages.selectExpr(*page_columns, *columns), ["question_id"]
        )
        return joined.drop("question_id")


def harvest(criteria: DataFrame, client: ServiceClient) -> Harvest:
    """Fetch all result pages for the accepted searches, deduplicating identical queries."""
    queries = materialize(_build_queries(criteria))
    initial_state = dict.fromkeys(("skip", "last_skip", "stride", "streak"), lit(0))
    pending = queries.drop("search_id").distinct().withColumns(initial_state)
    pages = []
    while not pages or not pending.isEmpty():
        pages.append(_filter_reachable_pages(_fetch_pages(pending, client)))
        unfinished = pages[-1].where(
            "skip = last_skip AND announces_more AND array_size(ids) > 0"
        )
        pending = _plan_next_pages(unfinished, client.live).select(pending.columns)
    searches = criteria.where("reject_reason IS NULL").select(*_SEARCH_COLUMNS)
    return Harvest(
        searches,
        queries.select(*_SEARCH_COLUMNS, "question_id"),
        reduce(DataFrame.union, pages),
    )


def _build_queries(criteria: DataFrame) -> DataFrame:
    tiles = when(predicates.is_unrestricted("tile_list"), array(lit(None))).otherwise(
        array_distinct(array_compact("tile_list"))
    )
    sentinel = filter_accepted(criteria, CDSE).withColumns(
        {
            "target": col("data_collection"),
            "tile": explode(tiles),
            "since": unix_seconds(utc_midnight("date_start")),
            "until": unix_seconds(utc_midnight("date_end")),
        }
    )
    landsat = with_datasets(filter_accepted(criteria, M2M)).withColumnRenamed(
        "dataset", "target"
    )
    landsat = landsat.withColumns(
        {"since": unix_date("date_start"), "until": unix_date("date_end") + 1}
    )
    query_id = sha2(to_json(struct(*_QUERY_COLUMNS)), 256).alias("question_id")
    queries = sentinel.unionByName(landsat, allowMissingColumns=True)
    return queries.select("search_id", query_id, *_QUERY_COLUMNS)


def _fetch_pages(pending: DataFrame, client: ServiceClient) -> DataFrame:
    """Fetch each pending page and add its item ``ids``, or an ``error`` on failure."""
    responses = client.call(
        pending.withColumns(
            {"source_ref": _build_request_url(), "payload": _build_request_payload()}
        )
    )
    responses = responses.withColumnRenamed("call_id", "response_id")
    item_id = f"get_json_object(item, if(service = '{CDSE}', '$.Id', '$.displayId'))"
    parsed = parse_bodies(responses).selectExpr(
        *responses.columns,
        "outcome",
        "announces_more",
        f"transform(items, item -> {item_id}) AS ids",
    )
    service_message = least(
        *(get_json_object("body", f"$.{name}") for name in MESSAGE_FIELDS)
    )
    error_columns = {
        name: coalesce(name, when(col("ids").isNull(), value))
        for name, value in {"error": col("outcome"), "message": service_message}.items()
    }
    return materialize(parsed.withColumns(error_columns))


def _filter_reachable_pages(pages: DataFrame) -> DataFrame:
    """Truncate each prefetched run after the first page that does not continue into the next."""
    run_keys = ["question_id", "since"]
    continues_run = "announces_more AND array_size(ids) = stride"
    run_ends = pages.where(
        f"skip < last_skip AND ({continues_run}) IS NOT TRUE"
    ).groupBy(*run_keys)
    run_ends = run_ends.agg(F.min("skip").alias("end_skip"))
    if not (size_bytes := measure_bytes(run_ends)):
        return pages
    joined = lookup(
        pages, broadcast_if_small(materialize(run_ends), size_bytes), run_keys, "left"
    )
    joined = joined.withColumn("last_skip", coalesce("end_skip", "last_skip"))
    return joined.where("skip <= last_skip").select(pages.columns)


def _plan_next_pages(pages: DataFrame, enforce_skip_limit: bool) -> DataFrame:
    """Plan each query's next run or, past the offset limit, the first page of each subrange."""
    next_skip = col("skip") + size("ids")
    duration = col("until") - col("since")
    has_limit = (col("service") == CDSE) & enforce_skip_limit
    needs_split = has_limit & (next_skip > MAX_CDSE_SKIP) & (duration > 1)
    step = when(needs_split, ceil(duration / _SUBRANGES_PER_SPLIT)).otherwise(
        duration + 1
    )
    range_starts = sequence("since", greatest("since", col("until") - 1), step)
    first_pages = pages.withColumn("piece", explode(range_starts)).withColumns(
        {
            "since": col("piece"),
            "until": least(col("piece") + step, "until"),
            "skip": when(needs_split, 0).otherwise(next_skip),
            "stride": size("ids"),
            "streak": expr("if(size(ids) = stride, streak + 1, 1)"),
        }
    )
    should_prefetch = ~has_limit & (col("streak") >= _MIN_PAGES_PER_RUN)
    prefetch_count = when(should_prefetch, col("streak") - 1).otherwise(0)
    return first_pages.withColumn(
        "ahead", explode(sequence(lit(0), prefetch_count))
    ).withColumns(
        {
            "skip": expr("skip + ahead * stride"),
            "last_skip": col("skip") + prefetch_count * col("stride"),
            "streak": expr("streak + ahead"),
        }
    )


def _build_request_url() -> Column:
    def format_timestamp(epoch_seconds: str) -> Column:
        utc = f"timestampadd(SECOND, {epoch_seconds}, TIMESTAMP_NTZ '1970-01-01')"
        return date_format(expr(utc), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")

    def build_attribute_filter(
        attribute_type: str, name: str, comparison: str, column: str
    ) -> Column:
        return format_string(
            _ATTRIBUTE_FILTER.format(attribute_type, name, comparison), column
        )

    product_filter = when(
        col("target").isin(*missions.SEARCHABLE_COLLECTIONS),
        format_string(_COLLECTION_FILTER, "target"),
    ).otherwise(
        build_attribute_filter("StringAttribute", "productType", "eq '%s'", "target")
    )
    tile = replace("tile", lit("'"), lit("''"))
    clauses = concat_ws(
        " and ",
        product_filter,
        build_attribute_filter("DoubleAttribute", "cloudCover", "lt %d", "max_cc"),
        format_string(_AREA_FILTER, geometry.bbox_to_wkt(WINDOW_COLUMNS)),
        format_string(_START_DATE_FILTER, col("date_start").cast("string")),
        format_string(
            _TIME_RANGE_FILTER, format_timestamp("since"), format_timestamp("until")
        ),
        when(tile.isNotNull(), format_string(_NAME_FILTER, tile)),
    )
    options = f"$expand=Attributes&$orderby=ContentDate/Start&$top={RESULT_CAPS[CDSE]}&$skip=%d"
    encoded_filter = replace(url_encode(clauses), lit("+"), lit("%20"))
    odata_url = format_string(
        f"{CDSE_SEARCH_URL}?$filter=%s&{options}", encoded_filter, "skip"
    )
    return when(col("service") == CDSE, odata_url).otherwise(M2M_SEARCH_URL)


def _build_request_payload() -> Column:
    """Build the JSON request body for a Landsat scene search."""
    payload = expr(f"""struct(
        target AS datasetName, {RESULT_CAPS[M2M]} AS maxResults, skip + 1 AS startingNumber,
        struct(
            struct(date_from_unix_date(int(since)) AS start,
                   date_from_unix_date(int(until - 1)) AS `end`) AS acquisitionFilter,
            struct(0 AS min, max_cc AS max) AS cloudCoverFilter,
            struct('mbr' AS filterType,
                   struct(west AS longitude, south AS latitude) AS lowerLeft,
                   struct(east AS longitude, north AS latitude) AS upperRight) AS spatialFilter
        ) AS sceneFilter)""")
    return when(col("service") == M2M, to_json(payload))
