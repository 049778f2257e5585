"""Tests for the live clients, run against in-process fake services."""

import io
import json
import re
import sys
from datetime import timedelta
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qs, urlsplit

import pytest
from pyspark import cloudpickle

from scenecat.client import Client
from scenecat.plans.search import (
    catalog_harvest,
    recorded_catalog_harvest,
    recorded_fetch_plan,
)
from scenecat.sinks import http
from scenecat.sinks.hosts import SignInRefused
from scenecat.sinks.http import Accounts, HttpHost
from scenecat.sinks.transfer import transfer
from scenecat.sources import harvest, ordering
from scenecat.sources.ordering import download_options
from scenecat.sources.responses import ingest_products
from scenecat.sources.services import ServiceClient
from scenecat.sources.tables import Tables
from tests import builders
from tests.builders import (
    NOON,
    config,
    landsat_id,
    product_item,
    rectangle,
    sorted_rows,
    scene_item,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# These credentials, and the tokens below, are dummy values for testing.
ACCOUNTS = Accounts("ann", "made-up password", "bob", "made-up token")


class FakeResponse(io.BytesIO):
    status = 200

    def __init__(self, content, missing_bytes=0):
        body = content if isinstance(content, bytes) else json.dumps(content).encode()
        super().__init__(body)
        self.headers = {"Content-Length": str(len(body) + missing_bytes)}


class FakeServices:
    """Fake CDSE and M2M APIs that log each request to a file."""

    def __init__(self, log_path, products=(), scenes=()):
        self.log = log_path
        self.products = products
        self.scenes = scenes
        log_path.touch()

    def requests(self, pattern=""):
        return [line for line in self.log.read_text().splitlines() if pattern in line]

    def __call__(self, request, timeout):
        url = request.full_url
        with self.log.open("a") as log:
            print(url, request.data.decode() if "scene-search" in url else "", file=log)
        if url == http.CDSE_TOKEN_URL:
            assert parse_qs(request.data.decode())["password"] == ["made-up password"]
            return FakeResponse({"access_token": "sentinel-token"})
        if url.startswith(http.CDSE_SEARCH_URL):
            return self.odata(
                {k: v for k, (v,) in parse_qs(urlsplit(url).query).items()}
            )
        if url.endswith("login-token"):
            return FakeResponse({"data": "landsat-token"})
        if url.startswith(http.M2M_API_URL):
            assert request.get_header("X-auth-token") == "landsat-token"
            data = self.m2m(
                url.removeprefix(http.M2M_API_URL), json.loads(request.data)
            )
            return FakeResponse({"data": data, "errorCode": None})
        expected_headers = (
            {"Authorization": "Bearer sentinel-token"} if "Products(" in url else {}
        )
        assert dict(request.header_items()) == expected_headers
        return FakeResponse(url.encode())

    def odata(self, query):
        since, until = re.findall(
            r"ContentDate/Start (?:ge|lt) (\S+)", query["$filter"]
        )
        matches = [
            item
            for item in self.products
            if since <= item["ContentDate"]["Start"] < until
        ]
        remaining = matches[int(query["$skip"]) :]
        top = int(query["$top"])
        return FakeResponse(
            {
                "value": remaining[:top],
                "@odata.nextLink": "more" if remaining[top:] else None,
            }
        )

    def m2m(self, endpoint, payload):
        def make_ticket(download_id):
            return dict(
                downloadId=download_id,
                entityId=f"e{download_id}",
                url=f"https://host.invalid/{download_id}",
            )

        if endpoint == "scene-search":
            dates = payload["sceneFilter"]["acquisitionFilter"]
            assert dates == {"start": "2024-01-01", "end": "2024-02-01"}
            return {
                "results": (
                    self.scenes if payload["datasetName"] == "landsat_ot_c2_l1" else []
                )
            }
        if endpoint == "download-options":
            bundle = dict(id="bundle", available=True, downloadSystem="ls_zip")
            return [
                bundle | {"entityId": entity_id} for entity_id in payload["entityIds"]
            ]
        if endpoint == "download-request":
            records = {
                item["entityId"][1:]: payload["label"] for item in payload["downloads"]
            }
            return dict(
                newRecords=records,
                duplicateProducts=[],
                preparingDownloads=[make_ticket(2)],
            )
        return {"available": [make_ticket(1), make_ticket(2), make_ticket(9)]}


def sensed(product_id, offset):
    start = (NOON + offset).strftime("%Y-%m-%dT%H:%M:%S.000Z")
    return product_item(str(product_id), ContentDate={"Start": start})


@pytest.mark.parametrize(
    ("max_skip", "requests"), [(harvest.MAX_CDSE_SKIP, 2), (0, 17)]
)
def test_harvest_paginates_past_skip_limit_and_restart_repeats_no_requests(
    spark, make_tables, workspace, tmp_path, monkeypatch, max_skip, requests
):
    monkeypatch.setattr(harvest, "MAX_CDSE_SKIP", max_skip)
    services = FakeServices(
        tmp_path / "log", [sensed(i, timedelta(minutes=20 * i)) for i in range(1400)]
    )
    data_dir = make_tables(searches=[builders.search(1), builders.search(2)]).data_dir

    def run_harvest():
        return sorted_rows(
            catalog_harvest(
                spark, data_dir, workspace.location, HttpHost(send=services)
            )
        )

    assert run_harvest() == [
        (search_id, "cdse", requests, 1400, True, None) for search_id in (1, 2)
    ]
    products = ingest_products(workspace.table("search_responses").read()).rows
    assert products.select("product_id").distinct().count() == 1400
    sent_requests = services.requests()
    assert len(sent_requests) == len(set(sent_requests)) == requests
    assert run_harvest() == [
        (search_id, "cdse", requests, 1400, True, None) for search_id in (1, 2)
    ]
    assert services.requests() == sent_requests


def make_filtered_search_tables(make_tables, **tables):
    return make_tables(
        aoi_features=[builders.feature(1, "a", rectangle(-1.5, 2, 3, 4.00004))],
        searches=[
            builders.search(1, aoi_id="a", max_cc=40, tile_list=["T'32", None]),
            builders.search(2, data_collection="LANDSAT-5", tile_list=["ignored"]),
            builders.search(3, "m2m", aoi_id="a", max_cc=40, sat_list=["LC09"]),
        ],
        **tables,
    ).data_dir


def test_requests_include_every_search_parameter(spark, make_tables, tmp_path):
    services = FakeServices(tmp_path / "log")
    catalog_harvest(
        spark, make_filtered_search_tables(make_tables), host=HttpHost(send=services)
    )
    urls = services.requests(http.CDSE_SEARCH_URL)
    type_query, collection_query = (
        parse_qs(urlsplit(url.strip()).query) for url in sorted(urls)
    )
    date_filter = (
        "ContentDate/Start gt 2024-01-01T00:00:00.000Z"
        " and ContentDate/Start ge 2024-01-01T00:00:00.000Z"
        " and ContentDate/Start lt 2024-02-01T00:00:00.000Z"
    )
    assert type_query == {
        "$filter": [
            "Attributes/OData.CSC.StringAttribute/any(a:a/Name eq 'productType'"
            " and a/OData.CSC.StringAttribute/Value eq 'S2MSI1C')"
            " and Attributes/OData.CSC.DoubleAttribute/any(a:a/Name eq 'cloudCover'"
            " and a/OData.CSC.DoubleAttribute/Value lt 40)"
            " and OData.CSC.Intersects(area=geography'SRID=4326;"
            "POLYGON ((-1.5 2.0, 3.0 2.0, 3.0 4.00004, -1.5 4.00004, -1.5 2.0))')"
            f" and {date_filter} and contains(Name,'T''32')"
        ],
        "$expand": ["Attributes"],
        "$orderby": ["ContentDate/Start"],
        "$top": ["1000"],
        "$skip": ["0"],
    }
    filter_pattern = f"Collection/Name eq 'LANDSAT-5' and .* lt 90.*-180.0 -90.0, 180.0 -90.0.* {date_filter}"
    assert re.fullmatch(filter_pattern, collection_query["$filter"][0])
    (m2m_request,) = services.requests("scene-search")
    assert json.loads(m2m_request.removeprefix(http.M2M_SEARCH_URL)) == {
        "datasetName": "landsat_ot_c2_l1",
        "maxResults": 10_000,
        "startingNumber": 1,
        "sceneFilter": {
            "acquisitionFilter": {"start": "2024-01-01", "end": "2024-02-01"},
            "cloudCoverFilter": {"min": 0, "max": 40},
            "spatialFilter": {
                "filterType": "mbr",
                "lowerLeft": {"longitude": -1.5, "latitude": 2},
                "upperRight": {"longitude": 3, "latitude": 4.00004},
            },
        },
    }


def make_recorded_search(exchange_id, body, status=200, **overrides):
    request = dict(target="S2MSI1C", tile="T'32", max_cc=40, page_offset=0)
    request |= dict(xmin=-1.5, ymin=2, xmax=3, ymax=4)
    response = dict(exchange_id=exchange_id, http_status=status, body=json.dumps(body))
    return builders.search(0) | request | response | overrides


def test_recorded_responses_are_replayed_only_for_matching_requests(
    spark, make_tables, workspace
):
    def make_page(ids, next_link=None):
        return {"value": list(map(product_item, ids)), "@odata.nextLink": next_link}

    auth_error = {"errorCode": "AUTH_EXPIRED", "errorMessage": "sign in again"}
    landsat_args = dict(service="m2m", target="landsat_ot_c2_l1", tile=None)
    exchanges = [
        make_recorded_search(0, make_page("xyz"), ymax=3.9999),
        make_recorded_search(1, make_page("xyz"), max_cc=41),
        make_recorded_search(2, {"detail": "busy"}, 503),
        make_recorded_search(3, make_page("ab", "more")),
        make_recorded_search(4, make_page("bc", "more"), page_offset=2, ymax=4.0001),
        make_recorded_search(5, make_page("", "more"), page_offset=4),
        make_recorded_search(6, auth_error, 401, **landsat_args),
        make_recorded_search(7, {"data": {"results": []}}, **landsat_args),
    ]
    data_dir = make_filtered_search_tables(make_tables, search_exchanges=exchanges)
    assert sorted_rows(
        recorded_catalog_harvest(spark, data_dir, workspace.location)
    ) == [
        (1, "cdse", 3, 3, True, None),
        (2, "cdse", 0, 0, False, None),
        (3, "m2m", 0, 0, False, "sign in again"),
    ]
    assert sorted_rows(
        workspace.table("failed_requests").read(), "search_id", "error"
    ) == [(2, "no reply"), (3, "HTTP 401: AUTH_EXPIRED: sign in again")]
    pages, responses = (
        workspace.table(name).read() for name in ("search_pages", "search_responses")
    )
    joined_df = pages.join(responses, "response_id", "full")
    assert sorted_rows(joined_df, "search_id", "page_offset") == [
        (1, 0),
        (1, 2),
        (1, 4),
    ]


def test_live_results_are_deduplicated_and_planned_but_not_filtered(
    spark, make_tables, workspace
):
    def make_item(product_id, baseline="N0500", tile="T1", **fields):
        return {"Id": product_id, "Name": builders.s2_name(baseline, tile), **fields}

    def make_cdse_exchange(exchange_id, tile, *items, next_link=None):
        return make_recorded_search(
            exchange_id, {"value": items, "@odata.nextLink": next_link}, tile=tile
        )

    def make_m2m_body(*id_pairs):
        return {
            "data": {"results": [dict(displayId=d, entityId=e) for d, e in id_pairs]}
        }

    t1_id, t2_id = landsat_id(), landsat_id(tier="T2")
    landsat_args = dict(service="m2m", target="landsat_ot_c2_l1", tile=None)
    filters = dict(aoi_id="a", max_cc=40)
    data_dir = make_tables(
        aoi_features=[builders.feature(1, "a", rectangle(-1.5, 2, 3, 4))],
        searches=[
            builders.search(1, tile_list=["b", "B"], outdir="/a", **filters),
            builders.search(2, tile_list=["B"], **filters),
            builders.search(3, "m2m", sat_list=["LC08"], outdir="/a", **filters),
        ],
        search_exchanges=[
            make_cdse_exchange(
                1, "b", make_item("moved", tile="T3", Online=True), next_link="lost"
            ),
            make_cdse_exchange(
                2,
                "B",
                make_item("new"),
                make_item("old", "N0400"),
                make_item("moved", tile="T2"),
                {},
            ),
            make_recorded_search(
                3,
                make_m2m_body((t1_id, "e0"), (t2_id, "e1"), (t1_id, "e1")),
                **landsat_args,
            ),
        ],
        download_options=[builders.option("e1")],
    ).data_dir
    plan = recorded_fetch_plan(spark, data_dir, workspace.location)
    plan = plan.selectExpr("*", "split_part(rel_path, '/', 2) AS folder")
    assert sorted_rows(
        plan, "search_id", "item_id", "complete", "folder", "action"
    ) == [
        (1, "moved", False, "T3", "fetch"),
        (1, "new", False, "T1", "fetch"),
        (2, "moved", True, None, "listed"),
        (2, "new", True, None, "listed"),
        (3, "e1", True, "LC08", "fetch"),
        (3, "e1", True, "LC08", "same_entity"),
    ]
    online_df = (
        workspace.table("results")
        .read()
        .where("get_json_object(item, '$.Online') = 'true'")
    )
    assert sorted_rows(online_df, "search_id", "item_id") == [(1, "moved")]
    assert sorted_rows(workspace.table("manifest").read(), "outdir", "item_name")[
        0
    ] == ("/a", t1_id)
    assert sorted_rows(workspace.table("dropped_items").read(), "item_no") == [(3,)]


def test_scenes_are_saved_when_ready_and_rejected_scenes_are_not_awaited(
    make_tables, workspace, tmp_path, monkeypatch
):
    archive_dir = tmp_path / "archive"
    file_count_log = tmp_path / "held"

    class SlowServices(FakeServices):
        def m2m(self, endpoint, payload):
            data = super().m2m(endpoint, payload)
            if endpoint == "download-request":
                data["failed"] = [
                    dict(downloadId=3, entityId="e3", errorMessage="withdrawn")
                ]
            if endpoint == "download-retrieve":
                with file_count_log.open("a") as log:
                    print(len(list(archive_dir.rglob("*.tar"))), file=log)
                if len(self.requests(endpoint)) < 3:
                    del data["available"][1]
            return data

    monkeypatch.setattr(ordering, "POLL_SECONDS", 0.01)
    services = SlowServices(tmp_path / "log")
    tables = make_tables(landsat_scenes=list(map(builders.scene, (1, 2, 3))))
    client = Client(tables, workspace, HttpHost(ACCOUNTS, send=services))
    outcomes = client.download_landsat(
        client.find_landsat("2024-01-01", "2024-02-01"), archive_dir
    )
    assert sorted_rows(outcomes, "entity_id", "status", "error") == [
        ("e1", "saved", None),
        ("e2", "saved", None),
        ("e3", "refused", "withdrawn"),
    ]
    assert file_count_log.read_text().split() == ["0", "1", "1"]
    assert len(services.requests("host.invalid")) == 2


def test_failed_requests_affect_only_their_own_scenes(
    make_tables, workspace, tmp_path, monkeypatch
):
    failure_patterns = {
        "download-options": "tm_c2",
        "download-request": "LE07",
        "download-retrieve": "LC09",
    }

    class PartiallyFailingServices(FakeServices):
        def __call__(self, request, timeout):
            endpoint = request.full_url.rpartition("/")[2]
            payload = str(request.data)
            if re.search(rf"[_-]{failure_patterns.get(endpoint)}", payload):
                return FakeResponse({"errorCode": "DOWN", "errorMessage": endpoint})
            return super().__call__(request, timeout)

    monkeypatch.setattr(ordering, "POLL_SECONDS", 0)
    monkeypatch.setattr(ordering, "MAX_FAILED_POLLS", 2)
    sensors = enumerate(("LC08", "LC09", "LE07", "LT05"), start=1)
    tables = make_tables(
        cdse_products=[builders.product(1)],
        landsat_scenes=[
            builders.scene(source_pos, landsat_id(sensor))
            for source_pos, sensor in sensors
        ],
        aoi_features=[builders.feature(1, "area", rectangle(0, 0, 1, 1))],
    )
    (tmp_path / "run.json").write_text(config())
    client = Client(
        tables,
        workspace,
        HttpHost(ACCOUNTS, send=PartiallyFailingServices(tmp_path / "log")),
    )
    items = client.run(str(tmp_path / "run.json"), tmp_path / "root")
    assert sorted_rows(items, "service", "source_pos", "status") == [
        ("cdse", 1, "saved"),
        ("m2m", 1, "saved"),
        *(("m2m", n, "no_ticket") for n in (2, 3, 4)),
    ]
    assert sorted_rows(
        workspace.table("undelivered").read(), "entity_id", "status", "error"
    ) == [
        (f"e{source_pos}", "failed", f"HTTP 200: DOWN: {endpoint}")
        for source_pos, endpoint in enumerate(reversed(failure_patterns), start=2)
    ]


def test_invalid_password_raises_before_any_search(workspace):
    requested_urls = []

    def send(request, timeout):
        requested_urls.append(request.full_url)
        body = FakeResponse({"error_description": "Invalid user credentials"})
        raise HTTPError(request.full_url, 401, "", {}, body)

    client = Client(Tables(workspace.spark), workspace, HttpHost(ACCOUNTS, send=send))
    with pytest.raises(SignInRefused, match="Invalid user credentials"):
        client.find_sentinel("2024-01-01", "2024-02-01")
    assert requested_urls == [http.CDSE_TOKEN_URL]


def test_config_file_runs_search_and_download_end_to_end(
    workspace, tmp_path, monkeypatch
):
    monkeypatch.setattr(ordering, "POLL_SECONDS", 0)
    scenes = [scene_item(landsat_id(processed=str(i)), f"e{i}") for i in (1, 2, 3)]
    item_without_collection = product_item("p1", Collection=None)
    services = FakeServices(tmp_path / "log", [item_without_collection], scenes)
    (tmp_path / "area.geojson").write_text(rectangle(0, 0, 1, 1))
    (tmp_path / "run.json").write_text(config(shapefile=str(tmp_path / "area.geojson")))
    existing_file = (
        tmp_path / f"root/a/Landsat/LC08/001034/{landsat_id(processed='3')}.tar"
    )
    existing_file.parent.mkdir(parents=True)
    existing_file.touch()

    client = Client(
        Tables(workspace.spark), workspace, HttpHost(ACCOUNTS, send=services)
    )
    items = client.run(str(tmp_path / "run.json"), tmp_path / "root")
    assert sorted_rows(items, "service", "action", "status") == [
        ("cdse", "fetch", "saved"),
        *[("m2m", "fetch", "saved")] * 2,
        ("m2m", "held", None),
    ]
    (product_file,) = (tmp_path / "root/a/Sentinel2/T32TPS").iterdir()
    assert product_file.read_text() == http.CDSE_PRODUCT_URL.format("p1")
    assert (
        len(services.requests("download-request"))
        == len(services.requests("download-retrieve"))
        == 1
    )


def test_transient_errors_are_retried_and_file_urls_are_rejected(
    spark, workspace, tmp_path
):
    scripted_results = iter([503, "unreachable", "cut off", "whole"])

    def send(request, timeout):
        result = next(scripted_results)
        if result == 503:
            raise HTTPError(request.full_url, result, "", {}, io.BytesIO())
        if result == "unreachable":
            raise URLError(result)
        return FakeResponse(result.encode(), missing_bytes=result == "cut off")

    rows = [("https://host.invalid/a", "o", "a"), ("file:///etc/hostname", "o", "b")]
    manifest = spark.createDataFrame(rows, ["source_ref", "outdir", "rel_path"])
    outcomes = transfer(
        manifest, HttpHost(send=send, backoff_seconds=0), tmp_path / "root", workspace
    )
    assert sorted_rows(outcomes, "rel_path", "status", "tries") == [
        ("a", "saved", 4),
        ("b", "failed", 0),
    ]
    assert [path.read_text() for path in (tmp_path / "root/o").iterdir()] == ["whole"]


@pytest.mark.parametrize(("token_seconds", "sign_ins"), [(540, 1), (0, 3)])
def test_token_is_reused_until_it_expires(
    tmp_path, monkeypatch, token_seconds, sign_ins
):
    monkeypatch.setattr(http, "TOKEN_SECONDS", token_seconds)
    services = FakeServices(tmp_path / "log")
    opener = HttpHost(ACCOUNTS, send=services).opener()
    assert [
        next(opener({"source_ref": ref, "service": "cdse"})).status for ref in "abc"
    ] == [200] * 3
    assert len(services.requests("token")) == sign_ins


def test_rejected_login_is_not_retried():
    attempts = []

    def send(request, timeout):
        attempts.append(request.full_url)
        raise HTTPError(request.full_url, 401, "", {}, io.BytesIO())

    opener = HttpHost(ACCOUNTS, send=send).opener()
    for product_id in "ab":
        with pytest.raises(ValueError, match="sign-in refused"):
            next(opener({"source_ref": product_id, "service": "cdse"}))
    assert attempts == [http.CDSE_TOKEN_URL]


def test_error_response_is_reported_and_not_cached(spark, workspace, tmp_path):
    def send(request, timeout):
        return FakeResponse(
            {"data": "landsat-token", "errorCode": "RATE_LIMIT", "errorMessage": "wait"}
        )

    scenes = spark.createDataFrame([("set", "e1")], ["dataset", "entity_id"])
    rate_limited_client = ServiceClient(
        HttpHost(send=send, backoff_seconds=0), workspace
    )
    failed_df = download_options(scenes, rate_limited_client).failed_scenes
    assert sorted_rows(failed_df) == [("e1", "HTTP 200: RATE_LIMIT: wait")]
    healthy_client = ServiceClient(
        HttpHost(send=FakeServices(tmp_path / "log")), workspace
    )
    options = download_options(scenes, healthy_client).replies.options
    assert sorted_rows(options, "entity_id", "available") == [("e1", True)]


def test_secrets_are_read_from_environment_and_hidden_from_repr(monkeypatch):
    monkeypatch.setenv("CDSE_PASSWORD", "made-up password")
    accounts = Accounts.from_environment()
    assert accounts.cdse_password == "made-up password"
    assert "made-up" not in repr(HttpHost(accounts))
