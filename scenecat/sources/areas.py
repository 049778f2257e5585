"""Read areas of interest from the shapefiles and GeoJSON files referenced by searches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get_json_object,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    transform,
)

from scenecat.functions import json
from scenecat.functions.evaluation import once
from scenecat.operators import reproject
from scenecat.session import materialize
from scenecat.sources.folders import read_files_by_path
from scenecat.sources.shapefiles import shapefile_features


def read_areas(
    aoi_ids: DataFrame, crs_definitions: DataFrame | None = None
) -> DataFrame:
    """Read the files in the ``aoi_id`` column as ``aoi_features`` rows in longitude and latitude.

    Files that are missing, corrupt or in an unknown coordinate system produce no rows.
    """
    paths = array("aoi_id", regexp_replace("aoi_id", r"\.shp\z", ".prj"))
    aoi_files = materialize(
        read_files_by_path(aoi_ids.select(explode(paths).alias("path")))
    )
    geojson = geojson_features(aoi_files.where(col("path").rlike(r"\.(geo)?json\z")))
    geojson_with_wkt = reproject.with_wkt(geojson, crs_definitions)
    return _reproject_features(
        shapefile_features(aoi_files).unionByName(geojson_with_wkt)
    )


def to_searchable_features(
    features: DataFrame, crs_definitions: DataFrame | None = None
) -> DataFrame:
    """Reproject ``aoi_features`` rows from any known ``epsg`` to longitude and latitude."""
    return _reproject_features(reproject.with_wkt(features, crs_definitions))


def geojson_features(uploads: DataFrame) -> DataFrame:
    """Parse GeoJSON FeatureCollection, Feature or geometry files into ``aoi_features`` rows."""
    schema = """features: array<string>, geometry: string,
        crs: struct<properties: struct<name: string>>"""
    documents = uploads.withColumn(
        "doc", once(json.parse_object("string(content)", schema))
    )
    feature_geometries = transform(
        "doc.features", lambda feature: get_json_object(feature, "$.geometry")
    )
    single_geometry = coalesce("doc.geometry", col("content").cast("string"))
    crs_name = col("doc.crs.properties.name")
    return documents.select(
        "path",
        regexp_extract(crs_name, r"EPSG:.*?(\d+)\z", 1)
        .try_cast("bigint")
        .alias("epsg"),
        posexplode_outer(coalesce(feature_geometries, array(single_geometry))),
    ).selectExpr(
        "xxhash64(path, pos) AS feature_id", "path AS aoi_id", "epsg", "col AS geometry"
    )


def _reproject_features(features: DataFrame) -> DataFrame:
    return reproject.as_aoi_features(materialize(reproject.reproject(features)))
