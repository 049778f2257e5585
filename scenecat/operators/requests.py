"""Validate submitted JSON configurations, and convert the valid ones to requests and searches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, expr, lit, transform, when

from scenecat import missions
from scenecat.functions import json
from scenecat.functions.dates import parse_date
from scenecat.functions.evaluation import once
from scenecat.operators.skew import lookup

RULES = {
    0: "the configuration is one whole JSON object",
    1: "the two query flags and the two download flags are booleans",
    2: "output_directory is a string that is not blank",
    3: "shapefile is a string that is not blank",
    4: "shapefile names a known area of interest",
    5: "date_start and date_end are year-month-day dates",
    6: "date_start is before date_end",
    7: "max_cloudcover is an integer from 0 to 100",
    8: f"landsat_satellite is a list drawn from {', '.join(missions.SENSORS)}",
    9: "s2_tile_list and landsat_tile_list are lists",
    10: "a download flag is true only if its query flag is",
}
KNOWN_AOI_RULE = 4

FLAGS = ("query_landsat", "query_sentinel2", "download_landsat", "download_sentinel2")
LISTS = ("landsat_satellite", "s2_tile_list", "landsat_tile_list")
SETTINGS = (
    "output_directory",
    "date_start",
    "date_end",
    *FLAGS,
    "max_cloudcover",
    *LISTS,
)

# Requests download final, best-quality Landsat scenes only.
REQUEST_TIERS = ("T1",)


def validate_configs(configs: DataFrame, features: DataFrame) -> DataFrame:
    """Add ``aoi_id``, the typed ``SETTINGS`` and ``broken_rules``, the sorted violated ``RULES`` keys.

    A value of the wrong JSON type becomes null. A rule is skipped if a rule it depends on is
    violated.
    """
    parsed = configs.withColumn(
        "doc", once(json.parse_values("config", ["shapefile", *SETTINGS]))
    )
    typed = parsed.withColumns(_parse_settings(col("doc"))).withColumn(
        "is_object", col("doc").isNotNull()
    )
    known_aois = features.groupBy("aoi_id").agg(lit(True).alias("aoi_known"))
    joined = lookup(typed.drop("doc"), known_aois, ["aoi_id"], "left")
    return joined.select(
        *configs.columns,
        "aoi_id",
        *SETTINGS,
        when(col("is_object"), _find_broken_rules())
        .otherwise(lit([0]))
        .alias("broken_rules"),
    )


def explode_violations(validated: DataFrame) -> DataFrame:
    """Return one row per request and violated rule; ``is_first`` marks the one to fix first."""
    return validated.selectExpr(
        "*", "posexplode(broken_rules) AS (place, rule_no)"
    ).selectExpr("request_id", "rule_no", "place = 0 AS is_first")


def valid_requests(validated: DataFrame) -> DataFrame:
    """Return the typed requests that pass every rule."""
    return validated.where("size(broken_rules) = 0").select(
        "request_id", "aoi_id", *SETTINGS
    )


def invalid_requests(validated: DataFrame) -> DataFrame:
    """Return invalid configurations as submitted, with the first violated rule and its description."""
    first_violation = col("broken_rules")[0]
    return (
        validated.where("size(broken_rules) > 0")
        .withColumns(
            {
                "rule_no": first_violation,
                "rule": lit(list(RULES.values()))[first_violation],
            }
        )
        .drop("aoi_id", *SETTINGS, "broken_rules")
    )


def as_searches(requests: DataFrame) -> DataFrame:
    """Convert each request to up to two rows in the ``searches`` schema, with its id as ``search_id``."""
    per_service = requests.selectExpr(
        "*",
        f"""stack(2, '{missions.CDSE}', query_sentinel2, download_sentinel2,
                     '{missions.M2M}', query_landsat, download_landsat)
            AS (service, queries, downloads)""",
    )
    return (
        per_service.where("queries")
        .selectExpr(
            "request_id AS search_id",
            "service",
            "aoi_id",
            "date_start",
            "date_end",
            "max_cloudcover AS max_cc",
            f"'{missions.LEVEL_1C}' AS data_collection",
            "s2_tile_list AS tile_list",
            "true AS filter_baseline",
            "true AS filter_date",
            "CAST(NULL AS array<string>) AS ron_list",
            "landsat_satellite AS sat_list",
            "landsat_tile_list AS pathrow_list",
            "if(downloads, output_directory, NULL) AS outdir",
        )
        .withColumn("tier_list", lit(list(REQUEST_TIERS)))
    )


def _parse_settings(doc: Column) -> dict[str, Column]:
    def parse_non_blank_string(key: str) -> Column:
        text = json.cast_json_value(doc[key], "string")
        return when(text.rlike(r"(?U)[^\s\x1c-\x1f]"), text)

    def parse_string_list(key: str) -> Column:
        return transform(
            json.parse_array_elements(doc[key]),
            lambda entry: json.cast_json_value(entry, "string"),
        )

    return {
        "aoi_id": parse_non_blank_string("shapefile"),
        "output_directory": parse_non_blank_string("output_directory"),
        "date_start": parse_date(json.cast_json_value(doc["date_start"], "string")),
        "date_end": parse_date(json.cast_json_value(doc["date_end"], "string")),
        "max_cloudcover": json.cast_json_value(
            doc["max_cloudcover"], "bigint"
        ).try_cast("int"),
        **{flag: json.cast_json_value(doc[flag], "boolean") for flag in FLAGS},
        **{key: parse_string_list(key) for key in LISTS},
    }


def _find_broken_rules() -> Column:
    sensors = ", ".join(f"'{sensor}'" for sensor in missions.SENSORS)
    violation_sql = {
        1: " OR ".join(f"{flag} IS NULL" for flag in FLAGS),
        2: "output_directory IS NULL",
        3: "aoi_id IS NULL",
        4: "aoi_id IS NOT NULL AND aoi_known IS NULL",
        5: "date_start IS NULL OR date_end IS NULL",
        6: "date_start >= date_end",
        7: "max_cloudcover IS NULL OR max_cloudcover < 0 OR max_cloudcover > 100",
        8: f"forall(landsat_satellite, sensor -> sensor IN ({sensors})) IS NOT TRUE",
        9: "s2_tile_list IS NULL OR landsat_tile_list IS NULL",
    }
    violation_sql[
        10
    ] = f"""NOT ({violation_sql[1]}) AND (download_landsat AND NOT query_landsat
        OR download_sentinel2 AND NOT query_sentinel2)"""
    return array_compact(
        array(*(when(expr(sql), rule_no) for rule_no, sql in violation_sql.items()))
    )
