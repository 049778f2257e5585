"""Evaluate any number of Sentinel catalog searches in a single pass over the catalog.

Step order matters. The search predicates run first and produce the *hits*, so an older baseline
is returned when the latest one is too cloudy. For Sentinel-2, baseline deduplication, footprint
deduplication and the orbit filter are then applied within each search.

A product may match many searches, so hit rows are kept narrow. Footprints and other wide columns
are joined afterwards, once per product, and only for the products that need them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    contains,
    count_if,
    explode,
    expr,
    flatten,
    get,
    left,
    lit,
    posexplode_outer,
    regexp_extract_all,
    regexp_substr,
    transform,
    when,
    xxhash64,
)

from scenecat import missions
from scenecat.functions import geometry, names, predicates
from scenecat.functions.dates import utc_date
from scenecat.functions.evaluation import ColumnOrName, apply_deferred_filter
from scenecat.functions.geometry import BBOX_COLUMNS, WINDOW_COLUMNS
from scenecat.operators import catalog, skew
from scenecat.operators.box_join import box_join, period, periods
from scenecat.operators.criteria import select_search_columns, filter_runnable
from scenecat.operators.layouts import prune_catalog
from scenecat.operators.line_ups import flag_duplicates_by_candidate_set
from scenecat.operators.runtime_filter import build_bloom_filter
from scenecat.session import materialize

# Up to this many tile-only searches are compared with every product in their date range. Above
# this threshold, a second catalog scan that joins on tile code is cheaper.
MAX_UNINDEXED_TILE_SEARCHES = 200

# Matches the zone and letters of a tile code such as 32TPS, or a prefix of one.
_TILE_CODE = r"\d\d[A-Za-z]{1,3}"
_FRAGMENT_LETTERS = 3

_SEARCH_COLUMNS = ("search_id", "data_collection", "filter_baseline", "filter_date")
_RULE_COLUMNS = (*_SEARCH_COLUMNS, "ron_list")
_PRODUCT_COLUMNS = ("source_pos", "product_id", "name")


def cdse_hits(
    criteria: DataFrame,
    products: DataFrame,
    by_cloud: bool = True,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Join each search to the products that satisfy its predicates, keeping all columns of both.

    ``products`` may be a streaming DataFrame. If ``by_cloud`` is false, any cloud cover passes,
    including an unknown one. If ``carry`` is given, the search columns are pruned to those
    columns, the search ID and the columns that the predicates use.
    """
    return _search(criteria, products, carry, by_cloud)[0]


def evaluate_hits(criteria: DataFrame, products: DataFrame) -> DataFrame:
    """Search the catalog and return the hits annotated by ``apply_rules``."""
    return apply_rules(*_search(criteria, products, _RULE_COLUMNS))


def cdse_results(
    criteria: DataFrame,
    products: DataFrame,
    carry: Sequence[str] = (),
    fetch: Sequence[str] = (),
) -> DataFrame:
    """Search the catalog and return the hits that pass every rule; see ``returned``."""
    return returned(
        *_search(criteria, products, [*_RULE_COLUMNS, *carry]), carry, fetch
    )


def apply_rules(
    hits: DataFrame, products: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Annotate hits with the outcome of each rule, passing through the narrow ``carry`` columns.

    ``superseded_by``, ``covered_by`` and ``kept`` come from the two deduplication rules, and
    ``on_orbit`` from the orbit filter. Sentinel-2 hits with a malformed name are dropped. Hits from
    other collections pass every rule and have a null ``scene_key``. ``tile`` is extracted before
    any shuffle, so tile-level reports do not shuffle product names.
    """
    is_s2 = col("data_collection").isin(*missions.S2_PRODUCT_TYPES)
    narrow_hits = hits.where(~is_s2 | names.s2_well_formed("name")).select(
        *dict.fromkeys([*_SEARCH_COLUMNS, *_PRODUCT_COLUMNS, *carry]),
        (~is_s2 | predicates.orbit_passes("name", "ron_list")).alias("on_orbit"),
    )
    scene_columns = {
        "scene_key": when(is_s2, names.s2_scene_key("name")),
        "baseline": names.s2_field("name", "baseline"),
        "tile": names.s2_field("name", "tile"),
    }
    return flag_duplicates_by_candidate_set(
        materialize(narrow_hits).withColumns(scene_columns), products
    )


def returned(
    hits: DataFrame,
    products: DataFrame,
    carry: Sequence[str] = (),
    fetch: Sequence[str] = (),
) -> DataFrame:
    """Return one row per search and product that passes deduplication and the orbit filter.

    The ``carry`` columns are passed through from the hits. The ``fetch`` columns are joined from
    ``products`` at the end, after prefiltering it with a Bloom filter of the results.
    """
    results = apply_rules(hits, products, carry).where("kept AND on_orbit")
    columns = dict.fromkeys(["search_id", *_PRODUCT_COLUMNS, "tile", *carry])
    results = results.select(*columns)
    wide_columns = [name for name in fetch if name not in columns]
    if not wide_columns:
        return results
    results = materialize(results)
    details = products.where(build_bloom_filter(results.select("source_pos"))).select(
        "source_pos", *wide_columns
    )
    return skew.lookup(results, details, ["source_pos"]).select(*columns, *wide_columns)


def _search(
    criteria: DataFrame,
    products: DataFrame,
    carry: Sequence[str] | None,
    by_cloud: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Return the hits and the pruned catalog that must be scanned to find them."""
    searches = filter_runnable(criteria, missions.CDSE)
    is_tile_only = is_tile_only_search()
    bounds = _collect_search_bounds(searches)
    products = _prefilter_products(
        prune_catalog(products, searches, "data_collection"), bounds
    )
    if by_cloud:
        products = products.where(
            predicates.cdse_cloud_passes("cloud_cover", lit(bounds.max_cc))
        )
    candidates = _get_candidate_products(products, bounds)

    def prune_columns(df: DataFrame) -> DataFrame:
        return select_search_columns(df, ["data_collection", "tile_list"], carry)

    if bounds.tile_searches <= MAX_UNINDEXED_TILE_SEARCHES:
        pairs = _join_by_area(candidates, prune_columns(searches))
    else:
        pairs = _join_by_area(
            candidates, prune_columns(searches.where(~is_tile_only))
        ).unionByName(
            _join_by_tile(
                candidates,
                prune_columns(searches.where(is_tile_only)),
                bounds.fragments,
            )
        )
    if by_cloud:
        pairs = pairs.where(predicates.cdse_cloud_passes("cloud_cover", "max_cc"))
    pairs = pairs.where(
        predicates.cdse_time_passes("sensing_time", "date_start", "date_end")
    )
    pairs = apply_deferred_filter(pairs, predicates.tile_passes("name", "tile_list"))
    is_definite_hit = expr(
        geometry.contains_bbox_side_sql(WINDOW_COLUMNS, BBOX_COLUMNS)
    )
    with_polygons = pairs.withColumn(
        "polygons", when(~is_definite_hit, geometry.parse_polygons("footprint"))
    )
    hits = apply_deferred_filter(
        with_polygons, is_definite_hit | geometry.intersects_bbox("polygons")
    ).drop("polygons")
    return hits, products


def _collect_search_bounds(searches: DataFrame) -> Row:
    """Collect the combined filter bounds of all searches into a single row.

    The collected sets are bounded by the number of possible periods and short tile fragments.
    """
    tile_entries = when(is_tile_only_search(), col("tile_list"))
    exploded = searches.select(
        "*",
        periods("date_start", "date_end").alias("period"),
        posexplode_outer(tile_entries).alias("entry_no", "entry"),
    )
    is_first_tile_row = (col("entry_no") == 0) & (col("period") == period("date_start"))
    return exploded.agg(
        collect_set("data_collection").alias("targets"),
        collect_set(_slot("period")).alias("slots"),
        F.min("date_start").alias("date_start"),
        F.max("date_end").alias("date_end"),
        F.max("max_cc").alias("max_cc"),
        count_if(is_first_tile_row).alias("tile_searches"),
        collect_set(when(~col("entry").rlike(_TILE_CODE), _extract_tile_code())).alias(
            "fragments"
        ),
    ).first()


def _slot(period_number: ColumnOrName) -> Column:
    return xxhash64("data_collection", period_number)


def _build_collection_predicates(reach: Row) -> dict[str, Column]:
    """Map ``product_type`` and ``collection`` to predicates matching the values being searched."""
    searchable = {
        "product_type": missions.SEARCHABLE_PRODUCT_TYPES,
        "collection": missions.SEARCHABLE_COLLECTIONS,
    }
    return {
        name: col(name).isin([target for target in targets if target in reach.targets])
        for name, targets in searchable.items()
    }


def _prefilter_products(products: DataFrame, reach: Row) -> DataFrame:
    """Filter products to the combined search bounds, using literals to allow predicate pushdown."""
    type_matches, collection_matches = _build_collection_predicates(reach).values()
    start, end = (lit(day).cast("date") for day in (reach.date_start, reach.date_end))
    return products.where(
        (type_matches | collection_matches)
        & predicates.cdse_time_passes("sensing_time", start, end)
    )


def _get_candidate_products(products: DataFrame, reach: Row) -> DataFrame:
    """Explode products into one row per matching ``data_collection``.

    Rows whose collection and period match no search are dropped before any footprint is parsed.
    """
    targets = array(
        *(
            when(matches, col(name))
            for name, matches in _build_collection_predicates(reach).items()
        )
    )
    candidates = products.withColumns(
        {"sensing_date": utc_date("sensing_time"), "data_collection": explode(targets)}
    ).withColumn("slot", _slot(period("sensing_date")))
    hash_literals = ", ".join(f"{key_hash}L" for key_hash in reach.slots) or "NULL"
    return candidates.where(f"slot IN ({hash_literals})").drop("slot")


def _join_by_area(products: DataFrame, searches: DataFrame) -> DataFrame:
    with_bbox = catalog.with_footprint_box(products)
    return box_join(with_bbox, searches, ["data_collection"], day="sensing_date")


def is_tile_only_search() -> Column:
    """Return a predicate that matches searches with a tile list and no AOI."""
    return col("aoi_id").isNull() & ~predicates.is_unrestricted("tile_list")


def _extract_tile_code() -> Column:
    """Extract the tile code from ``entry``, falling back to a prefix such as ``T32`` or ``TPS``."""
    code = regexp_substr("entry", lit(_TILE_CODE))
    return coalesce(code, left("entry", lit(_FRAGMENT_LETTERS)))


def _join_by_tile(
    products: DataFrame, searches: DataFrame, fragments: list[str]
) -> DataFrame:
    """Join products to tile-only searches, using the tile code or fragment as the join key.

    No match is lost: a name that contains a tile list entry also contains its code or fragment.
    """
    tile_entries = searches.select(
        "*",
        explode(array_distinct(array_compact("tile_list"))).alias("entry"),
        periods("date_start", "date_end").alias("period"),
    ).withColumn("code", _extract_tile_code())
    code_prefixes = transform(
        regexp_extract_all("name", lit(_TILE_CODE), 0),
        lambda code: array(left(code, lit(3)), left(code, lit(4)), code),
    )
    ngram_arrays = (
        expr(
            f"transform(sequence(1, length(name)), start -> substring(name, start, {length}))"
        )
        for length in set(map(len, fragments))
    )
    matched_fragments = (
        F.filter(ngrams, lambda ngram: ngram.isin(fragments)) for ngrams in ngram_arrays
    )
    keyed_products = products.select(
        "*",
        period("sensing_date").alias("period"),
        explode(
            array_distinct(concat(flatten(code_prefixes), *matched_fragments))
        ).alias("code"),
    )
    pairs = skew.many_to_many_join(
        keyed_products, tile_entries, ["code", "period", "data_collection"]
    )
    first_match = get(F.filter("tile_list", lambda entry: contains("name", entry)), 0)
    pairs = apply_deferred_filter(pairs, col("entry") == first_match).drop(
        "entry", "code", "period"
    )
    return catalog.with_footprint_box(pairs)
