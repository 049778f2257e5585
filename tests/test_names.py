"""Tests for deriving fields and archive paths from product names and display IDs."""

from itertools import product

from scenecat.functions import names
from tests.builders import sorted_rows


def evaluate_columns(spark, text, *columns):
    return tuple(spark.createDataFrame([(text,)], "n string").select(*columns).first())


def test_tokens_match_str_split_for_all_short_strings(spark):
    texts = [
        "".join(chars) for length in range(8) for chars in product("_aé", repeat=length)
    ]
    df = spark.createDataFrame([(text,) for text in texts], "n string")
    parsed_df = df.select(
        "n", names.s2_scene_key("n"), *(names.token("n", i) for i in range(7))
    )
    for text, key, *tokens in parsed_df.collect():
        parts = text.split("_")
        assert tokens == (parts + [None] * 7)[:7]
        assert key == ("_".join(parts[:3] + parts[4:6]) if len(parts) >= 6 else None)


def test_sentinel_paths_replace_only_the_literal_suffix(spark):
    texts = [
        "a_b_c_d_e_T1_x.SAFE",
        "a_b_c_d_e_T1_xxSAFE.safe",
        "a_b_c_d_e__x.SAFE.SAFE",
        "a_b",
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, n string")
    assert sorted_rows(df.select("i", names.s2_archive_path("n").alias("path"))) == [
        (0, "Sentinel2/T1/a_b_c_d_e_T1_x.zip"),
        (1, "Sentinel2/T1/a_b_c_d_e_T1_xxSAFE.safe"),
        (2, "Sentinel2/a_b_c_d_e__x.zip.zip"),
        (3, None),
    ]


def test_landsat_fields_keep_leading_zeros(spark):
    display_id = "LT05_L1TP_001034_20050601_20200901_02_T1"
    satellite = names.landsat_satellite("n")
    columns = (
        names.landsat_pathrow("n"),
        names.landsat_tier("n"),
        names.landsat_archive_path("n"),
    )
    assert evaluate_columns(
        spark, display_id, names.sensor_dataset(satellite), *columns
    ) == (
        "landsat_tm_c2_l1",
        "001034",
        "T1",
        f"Landsat/LT05/001034/{display_id}.tar",
    )


def test_short_display_id_has_no_path(spark):
    columns = (names.landsat_well_formed("n"), names.landsat_archive_path("n"))
    assert evaluate_columns(spark, "LT04_L1TP", *columns) == (False, None)
