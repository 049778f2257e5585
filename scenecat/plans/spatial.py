"""Spatial jobs on areas of interest (AOIs), footprints and their intersections."""

from pyspark.sql import DataFrame, SparkSession

from scenecat.missions import CDSE
from scenecat.operators import aoi, catalog, coverage, reproject, spatial_joins
from scenecat.operators.cdse_search import cdse_results
from scenecat.operators.skew import broadcast_if_small, lookup
from scenecat.operators.tile_cover import tile_cover
from scenecat.sinks.store import Workspace
from scenecat.sources.shapefiles import shapefile_features
from scenecat.sources.tables import Tables
from scenecat.workflows.searching import build_search_criteria


def aoi_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longitude/latitude bounding box used to search each AOI."""
    return aoi.aoi_bounds(Tables(spark, data_dir)["aoi_features"])


def aoi_reproject(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Reproject all AOI vertices to longitude/latitude; write ``rejects``."""
    features = Tables(spark, data_dir)["aoi_features"]
    Workspace(spark, work_dir).publish(rejects=aoi.get_rejected_features(features))
    return aoi.aoi_vertices(features)


def aoi_reproject_any_crs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject stored and uploaded features to WGS84 GeoJSON.

    Supports national grids and datums. The optional ``crs_definitions`` table defines CRS codes
    that are not built in.
    """
    tables = Tables(spark, data_dir)
    features = reproject.with_wkt(
        tables["aoi_features"], tables.or_empty("crs_definitions")
    )
    return reproject.reproject(
        features.unionByName(shapefile_features(tables["aoi_files"]))
    )


def grid_feature_reproject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject points, lines and polygons from a user-defined CRS to WGS84 GeoJSON."""
    tables = Tables(spark, data_dir)
    crs_definitions = broadcast_if_small(tables["crs_definitions"])
    features_with_crs = lookup(
        tables["grid_features"], crs_definitions, ["crs_code"], "left"
    )
    return reproject.reproject(features_with_crs.drop("crs_code"))


def footprint_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area, bounding box and geometry counts of each catalog footprint."""
    return catalog.footprint_geometry(Tables(spark, data_dir)["cdse_products"])


def cdse_aoi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the products available over each AOI, per CDSE collection."""
    tables = Tables(spark, data_dir)
    return spatial_joins.cdse_aoi_join(tables["aoi_features"], tables["cdse_products"])


def landsat_aoi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the path/rows that intersect each AOI and count their scenes that fully contain it."""
    tables = Tables(spark, data_dir)
    return spatial_joins.landsat_aoi_join(
        tables["aoi_features"], tables["landsat_scenes"]
    )


def aoi_observation_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clear days per AOI and month, for each mission and for both combined."""
    tables = Tables(spark, data_dir)
    return spatial_joins.observation_calendar(
        tables["aoi_features"], tables["cdse_products"], tables["landsat_scenes"]
    )


def search_outline_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each result's coverage of the exact AOI geometry, to find bbox-only matches."""
    tables = Tables(spark, data_dir)
    criteria = build_search_criteria(tables, CDSE, "aoi_id")
    results = cdse_results(
        criteria, tables["cdse_products"], ["aoi_id"], fetch=["footprint"]
    )
    return coverage.outline_coverage(results, tables["aoi_features"])


def search_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each search's bounding box each day's products cover in combination."""
    tables = Tables(spark, data_dir)
    criteria = build_search_criteria(tables, CDSE, "aoi_id")
    products = tables["cdse_products"]
    results = cdse_results(criteria, products, ["sensing_date"], fetch=["footprint"])
    return coverage.daily_coverage(results, criteria)


def cross_sensor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each clear Landsat scene with the nearest clear S2 product, for cross-calibration."""
    tables = Tables(spark, data_dir)
    return spatial_joins.cross_sensor_pairs(
        tables["landsat_scenes"], tables["cdse_products"]
    )


def tile_pathrow_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map Sentinel-2 tiles to overlapping path/rows, to convert between tile and path/row lists."""
    tables = Tables(spark, data_dir)
    return spatial_joins.tile_pathrow_crosswalk(
        tables["cdse_products"], tables["landsat_scenes"]
    )


def aoi_overlap_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster AOIs whose bounding boxes overlap transitively, so each cluster needs one search."""
    return spatial_joins.aoi_overlap_clusters(Tables(spark, data_dir)["aoi_features"])


def s2_clear_mosaics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each overpass's clear products into connected components, one per mosaic."""
    return spatial_joins.clear_mosaics(Tables(spark, data_dir)["cdse_products"])


def aoi_tile_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a small set of tiles covering each AOI, to avoid downloading redundant tiles."""
    tables = Tables(spark, data_dir)
    return tile_cover(tables["aoi_features"], tables["cdse_products"])
