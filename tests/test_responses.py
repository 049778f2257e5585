"""Tests for parsing stored search responses and upserting them into catalog tables."""

import json
from datetime import date, timedelta

from scenecat.client import Client
from scenecat.plans import ingest
from scenecat.sources import folders, responses
from scenecat.sources.tables import SCHEMAS
from tests.builders import (
    NOON,
    product,
    product_item,
    response,
    sorted_rows,
    scene_item,
    values_of,
)


def stored(spark, *rows):
    return spark.createDataFrame(rows, SCHEMAS["search_responses"])


def test_audit_assigns_first_matching_outcome_to_each_response(spark):
    empty_body = {"data": {"results": []}, "errorCode": None}
    # The malformed bodies are synthetic.
    responses_df = stored(
        spark,
        response(1, None),
        response(2, '{"value":[]}<html>'),
        response(3, {"value": {"Id": "a"}}),
        response(4, {"value": [1, None], "errorCode": "X"}, http_status=404),
        *[response(5, {"value": [{}] * 1000})] * 2,
        response(6, empty_body | {"errorCode": 7}, "m2m", http_status=404),
        response(7, empty_body, "m2m", http_status=401),
        response(8, empty_body, "m2m", http_status=None),
        response(9, {"data": "none", "value": []}, "m2m"),
        response(10, empty_body, "M2M"),
    )
    assert sorted_rows(responses.audit_responses(responses_df).drop("service")) == [
        (1, "unreadable", None, None, 1),
        (2, "unreadable", None, None, 1),
        (3, "no_items_field", None, None, 1),
        (4, "ok", 2, None, 1),
        (5, "capped", 1000, None, 2),
        (6, "service_error", None, "7", 1),
        (7, "http_error", None, None, 1),
        (8, "ok", 0, None, 1),
        (9, "no_items_field", None, None, 1),
    ]


def test_invalid_items_are_quarantined_without_affecting_valid_items(spark):
    def make_cloud_attributes(*values):
        return [7, *({"Name": "cloudCover", "Value": value} for value in values)]

    items = [
        product_item(
            "a", Attributes=make_cloud_attributes("12.5", 99), ContentLength="12"
        ),
        "no object",
        product_item("b", modified="yesterday"),
        product_item(
            "c",
            "2024-02-01T00:00:00",
            Attributes=make_cloud_attributes("NaN", 1),
            ContentLength=[],
        ),
        product_item(
            "d", "2024-02-01T01:00:00+01:00", Attributes="none", GeoFootprint=None
        ),
    ]
    products_df, quarantine_df = responses.ingest_products(
        stored(spark, response(1, {"value": items}), response(2, ""))
    )
    feb_1_epoch = 1706745600
    actual_df = products_df.selectExpr(
        "item_no", "cloud_cover", "content_length", "unix_seconds(modified_at) AS s"
    )
    assert sorted_rows(actual_df) == [
        (0, 12.5, 12, feb_1_epoch),
        (3, None, None, feb_1_epoch),
        (4, None, None, feb_1_epoch),
    ]
    assert values_of(products_df.where("footprint IS NULL"), "product_id") == ["d"]
    assert sorted_rows(quarantine_df, "response_id", "item_no", "reason") == [
        (1, 1, "missing_product_id"),
        (1, 2, "missing_modified_at"),
        (2, None, "unreadable"),
    ]


def test_accepts_duplicate_json_keys_and_rejects_trailing_text(spark):
    def make_responses(service, wrap_items, item):
        body = json.dumps(wrap_items([item, item | {"odd": "@"}])).replace(
            '"@"', '{"a": 1, "a": 2}'
        )
        return response(1, body, service), response(
            2, body + '],"seal":1} junk', service
        )

    short_timestamp_item = product_item(
        "a", "2024-01-10T13:00+01:00", ContentDate={"Start": "2024-01-10T12:00Z"}
    )
    sentinel_df = stored(
        spark,
        *make_responses("cdse", lambda items: {"value": items}, short_timestamp_item),
    )
    landsat_item = scene_item("a", "e")
    landsat_df = stored(
        spark,
        *make_responses(
            "m2m", lambda items: {"data": {"results": items}}, landsat_item
        ),
    )
    for responses_df in (sentinel_df, landsat_df):
        assert sorted_rows(
            responses.audit_responses(responses_df), "outcome", "item_count"
        ) == [("ok", 2), ("unreadable", None)]
    assert sorted_rows(responses.ingest_scenes(landsat_df).rows, "item_no", "xmax") == [
        (0, 1),
        (1, 1),
    ]
    products_df = responses.ingest_products(sentinel_df).rows.select(
        "sensing_time", "modified_at"
    )
    assert (
        products_df.toArrow().to_pylist()
        == [dict(sensing_time=NOON, modified_at=NOON)] * 2
    )


def test_ingests_scenes_from_response_directory(spark, tmp_path):
    results = {"results": [scene_item("a", "e1", cloudCover=-1), scene_item("b", None)]}
    error_body = {"data": results, "errorCode": "LIMIT", "errorMessage": "slow down"}
    (tmp_path / "good.json").write_text(json.dumps({"data": results}, indent=2))
    (tmp_path / "failed.json").write_text(json.dumps(error_body))
    scenes_df, quarantine_df = responses.ingest_scenes(
        folders.read_responses(spark, str(tmp_path), "m2m", "set")
    )
    columns = ("display_id", "dataset", "acquired", "cloud_cover", "xmin", "ymax")
    assert sorted_rows(scenes_df, *columns) == [
        ("a", "set", date(2024, 1, 10), -1, 0, 1)
    ]
    assert sorted_rows(quarantine_df, "reason", "error_code", "error_message") == [
        ("missing_entity_id", None, None),
        ("service_error", "LIMIT", "slow down"),
    ]


def test_catalog_merge_keeps_latest_version_and_is_idempotent(
    spark, make_tables, workspace
):
    same_timestamp = "2024-01-10T12:00:00Z"
    stale_timestamp = "2024-01-01T00:00:00Z"
    earlier_items = [
        product_item("p1", stale_timestamp),
        product_item("p2", same_timestamp),
        product_item("new", Name="early"),
    ]
    tables = make_tables(
        cdse_products=[
            product(1),
            product(2),
            product(3, product_id="p1", cloud_cover=33),
        ],
        search_responses=[
            response(9, {"value": earlier_items}),
            response(
                8,
                {"value": [product_item("new")]},
                received_at=NOON + timedelta(hours=1),
            ),
        ],
    )
    merged_df = ingest.cdse_catalog_merge(spark, tables.data_dir, workspace.location)
    assert sorted_rows(
        merged_df.where("name != 'early'"),
        "product_id",
        "cloud_cover",
        "content_length",
        "change",
    ) == [
        ("new", 5, None, "inserted"),
        ("p1", 33, 100, "kept"),
        ("p2", 5, None, "updated"),
    ]
    catalog = workspace.table("cdse_products")
    rows_before = sorted_rows(catalog.read())
    ingest.cdse_catalog_merge(spark, tables.data_dir, workspace.location)
    assert sorted_rows(catalog.read()) == rows_before

    client = Client.stored(spark, [workspace.location, tables.data_dir])
    matches_df = client.find_sentinel("2024-01-01", "2024-02-01", filter_date=False)
    assert sorted_rows(matches_df, "source_pos", "product_id") == [
        (3, "p1"),
        (4, "p2"),
        (5, "new"),
    ]


def test_flattens_nested_item_fields_into_rows(spark, make_tables, workspace):
    attributes = [
        {"Name": "n", "Value": 1.5},
        {"Name": "n", "Value": 2},
        {"Name": "none"},
        7,
    ]
    attributes += [{"Name": 3, "Value": 3}, {"Name": "o", "Value": {"on": True}}]
    nested_fields = {"a/b": {"~": {"": {"Attributes": [{"Name": "x"}], "e": {}}}}}
    items = [{"Id": "p", "Attributes": attributes, **nested_fields}, '{"Id": 1}', None]
    items += [{"Id": 5, "Size": "12", "Attributes": []}, {}]
    response_row = response(1, {"value": items})
    data_dir = make_tables(
        search_responses=[response_row, response_row, response(2, "<html>")]
    ).data_dir
    fields_df = ingest.cdse_product_fields(spark, data_dir, workspace.location)
    assert sorted_rows(fields_df.drop("response_id")) == [
        (0, "/Attributes/n", "p", "number", None, 1.5, "1.5"),
        (0, "/Attributes/none", "p", "null", None, None, "null"),
        (0, "/Attributes/o/on", "p", "boolean", "true", None, "true"),
        (0, "/Id", "p", "string", "p", None, '"p"'),
        (0, "/a~1b/~0//Attributes", "p", "array", None, None, '[{"Name":"x"}]'),
        (0, "/a~1b/~0//e", "p", "object", None, None, "{}"),
        (3, "/Attributes", None, "object", None, None, "{}"),
        (3, "/Id", None, "number", None, 5, "5"),
        (3, "/Size", None, "string", "12", None, '"12"'),
    ]
    assert sorted_rows(
        workspace.table("quarantine").read(), "response_id", "item_no", "reason"
    ) == [(1, 1, "not_an_object"), (1, 2, "not_an_object"), (2, None, "unreadable")]
