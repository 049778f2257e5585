"""Build searches from the ``searches`` table or from Python arguments."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.types import ArrayType, StructField, StructType

from scenecat.operators.criteria import resolve_searches
from scenecat.sources.areas import read_areas, to_searchable_features
from scenecat.sources.tables import SCHEMAS, Tables

# A shapefile or GeoJSON path, a DataFrame with ``epsg`` and ``geometry``, or None for worldwide.
Area = str | DataFrame | None
Day = date | str
Texts = str | Sequence[str] | None


def build_search_criteria(
    tables: Tables, service: str | None = None, having: str | None = None
) -> DataFrame:
    """Build search criteria, optionally filtered by ``service`` and a non-null ``having`` column."""
    searches = tables["searches"]
    if service:
        searches = searches.where(col("service") == service)
    if having:
        searches = searches.where(col(having).isNotNull())
    return resolve_searches(searches, tables["aoi_features"])


def with_single_search(
    tables: Tables,
    service: str,
    date_start: Day,
    date_end: Day,
    area: Area = None,
    **columns: object,
) -> Tables:
    """Return ``tables`` with ``searches`` replaced by a single search, usable in any workflow.

    ``columns`` sets additional columns of ``searches``, such as ``outdir`` or ``tier_list``.
    """
    schema = StructType.fromDDL(SCHEMAS["searches"])
    if unknown_cols := columns.keys() - set(schema.names):
        raise TypeError(f"unknown search arguments: {sorted(unknown_cols)}")
    values = {
        "search_id": 0,
        "service": service,
        "aoi_id": "area" if isinstance(area, DataFrame) else area and str(area),
        "date_start": _as_date(date_start),
        "date_end": _as_date(date_end),
        **columns,
    }

    def build_literal(field: StructField) -> Column:
        to_column = text_list if isinstance(field.dataType, ArrayType) else lit
        return to_column(values.get(field.name)).cast(field.dataType).alias(field.name)

    search = tables.spark.range(1, numPartitions=1).select(*map(build_literal, schema))
    crs_definitions = tables["crs_definitions"] if "crs_definitions" in tables else None
    if isinstance(area, DataFrame):
        geometries = area.select("epsg", "geometry").distinct()
        id_cols = {"aoi_id": lit("area"), "feature_id": xxhash64("epsg", "geometry")}
        features = to_searchable_features(
            geometries.withColumns(id_cols), crs_definitions
        )
    else:
        features = (
            read_areas(search, crs_definitions)
            if area
            else tables.empty("aoi_features")
        )
    return tables.replacing(searches=search, aoi_features=features)


def text_list(texts: Texts) -> Column:
    """Build an ``array<string>`` literal. A string gives one element; None gives an empty array."""
    return lit([texts] if isinstance(texts, str) else list(texts or ())).cast(
        "array<string>"
    )


def _as_date(value: Day) -> date:
    return (
        datetime.strptime(value, "%Y-%m-%d").date() if isinstance(value, str) else value
    )
