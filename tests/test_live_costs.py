"""Planning from live searches stores one file per response and parses only the required fields."""

import json

from scenecat.plans.search import recorded_fetch_plan
from scenecat.session import materialize
from scenecat.sources import responses
from scenecat.sources.harvest import harvest
from scenecat.sources.recorded_searches import RecordedSearches
from scenecat.sources.services import ServiceClient
from scenecat.workflows.searching import build_search_criteria
from tests.builders import product_item, sorted_rows, search


def make_search_exchange():
    """Build a synthetic request/response record for the default search."""
    request = dict(target="S2MSI1C", max_cc=90, xmin=-180, ymin=-90, xmax=180, ymax=90)
    body = json.dumps({"value": [product_item("p1")]})
    return (
        search(0)
        | request
        | dict(exchange_id=1, page_offset=0, http_status=200, body=body)
    )


def test_completed_request_resumes_from_a_single_cached_file(
    make_tables, workspace, tmp_path
):
    tables = make_tables(
        searches=[search(1)], search_exchanges=[make_search_exchange()]
    )
    criteria = build_search_criteria(tables)
    for recordings in (tables["search_exchanges"], tables.empty("search_exchanges")):
        pages = harvest(
            criteria, ServiceClient(RecordedSearches(recordings), workspace)
        ).responses
        assert sorted_rows(pages, "http_status", "body") == [
            (200, make_search_exchange()["body"])
        ]
    assert len(list(tmp_path.glob("*/service_calls/answers/0/*/*"))) == 1
    assert not list(tmp_path.glob("*/service_calls/receipts/*/*"))


def test_fetch_plan_keeps_raw_items_without_parsing_attributes(
    spark, make_tables, workspace, monkeypatch
):
    materialized_dfs = []
    monkeypatch.setattr(
        responses,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    tables = make_tables(
        searches=[search(1, outdir="/a")], search_exchanges=[make_search_exchange()]
    )
    plan = recorded_fetch_plan(spark, tables.data_dir, workspace.location)
    assert sorted_rows(plan, "item_id", "complete", "action") == [("p1", True, "fetch")]
    assert json.loads(
        workspace.table("results").read().first()["item"]
    ) == product_item("p1")
    assert materialized_dfs and not any(
        "cloud_cover" in df.columns for df in materialized_dfs
    )
