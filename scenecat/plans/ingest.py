"""Jobs that ingest raw responses, request configs and uploads into tables.

Invalid records are never dropped: they are written to a quarantine table with a reason.
"""

from pyspark.sql import DataFrame, SparkSession

from scenecat.operators import requests
from scenecat.session import materialize
from scenecat.sinks.catalogs import (
    PRODUCTS_SPEC,
    SCENES_SPEC,
    CatalogSpec,
    StoredCatalog,
)
from scenecat.sinks.store import Workspace
from scenecat.sources import responses, shapefiles
from scenecat.sources.product_fields import product_fields
from scenecat.sources.tables import Tables


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all validation rule violations for each submitted config."""
    return requests.explode_violations(_validate_configs(Tables(spark, data_dir)))


def request_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest valid configs into the typed ``requests`` table."""
    validated = materialize(_validate_configs(Tables(spark, data_dir)))
    return Workspace(spark, work_dir).publish(
        requests=requests.valid_requests(validated),
        quarantine=requests.invalid_requests(validated),
    )["requests"]


def response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which stored responses failed or were truncated at the service's result limit."""
    return responses.audit_responses(Tables(spark, data_dir)["search_responses"])


def cdse_catalog_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest stored CDSE responses into the typed ``products`` table."""
    result = responses.ingest_products(Tables(spark, data_dir)["search_responses"])
    outputs = Workspace(spark, work_dir).publish(
        products=result.rows, quarantine=result.quarantine
    )
    return outputs["products"].drop("received_at")


def cdse_product_fields(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Flatten the products in stored responses into the long-format ``product_fields`` table."""
    fields, quarantine = product_fields(Tables(spark, data_dir)["search_responses"])
    outputs = Workspace(spark, work_dir).publish(
        product_fields=fields, quarantine=quarantine
    )
    return outputs["product_fields"]


def landsat_catalog_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest stored Landsat responses into the typed ``scenes`` table."""
    result = responses.ingest_scenes(Tables(spark, data_dir)["search_responses"])
    outputs = Workspace(spark, work_dir).publish(
        scenes=result.rows, quarantine=result.quarantine
    )
    return outputs["scenes"].drop("received_at")


def cdse_catalog_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert responses into ``cdse_products``, keeping the most recently modified version."""
    merged = _merge(Tables(spark, data_dir), Workspace(spark, work_dir), PRODUCTS_SPEC)
    value_columns = (
        "name",
        "product_type",
        "cloud_cover",
        "sensing_time",
        "modified_at",
        "content_length",
    )
    return merged.select("product_id", *value_columns, "change")


def landsat_catalog_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert responses into ``landsat_scenes``, keeping the most recently received record."""
    merged = _merge(Tables(spark, data_dir), Workspace(spark, work_dir), SCENES_SPEC)
    return merged.select(
        "display_id", "entity_id", "dataset", "acquired", "cloud_cover", "change"
    )


def aoi_shapefile_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest valid shapefiles into ``aoi_features``; return each upload's status and bounding box.

    New feature IDs start after the highest existing ID.
    """
    tables = Tables(spark, data_dir)
    next_id = (
        tables.or_empty("aoi_features")
        .selectExpr("coalesce(max(feature_id) + 1, 0)")
        .first()
    )
    result = shapefiles.ingest_shapefiles(tables["aoi_files"], *next_id)
    Workspace(spark, work_dir).publish(
        aoi_features=result.features, quarantine=result.quarantine
    )
    return result.report


def _validate_configs(tables: Tables) -> DataFrame:
    return requests.validate_configs(tables["request_configs"], tables["aoi_features"])


def _merge(tables: Tables, workspace: Workspace, spec: CatalogSpec) -> DataFrame:
    catalog = StoredCatalog(workspace, spec)
    catalog.load(tables[spec.name])
    catalog.merge(tables["search_responses"])
    catalog.table.compact()
    return catalog.table.read()
