"""Tests that prefetching a paginated query returns the same pages as sequential requests."""

import json
from itertools import accumulate

from scenecat.sources.harvest import harvest
from scenecat.sources.recorded_searches import RecordedSearches
from scenecat.sources.services import ServiceClient
from scenecat.workflows.searching import build_search_criteria
from tests.builders import sorted_rows, search


def page(offset, size, has_next):
    """Build a synthetic response page for the default search."""
    items = [{"Id": str(offset + i)} for i in range(size)]
    body = json.dumps({"value": items, "@odata.nextLink": "more" if has_next else None})
    request = dict(target="S2MSI1C", max_cc=90, xmin=-180, ymin=-90, xmax=180, ymax=90)
    response = dict(exchange_id=offset, page_offset=offset, http_status=200, body=body)
    return search(0) | request | response


def test_prefetching_reduces_request_batches_and_drops_unreachable_pages(
    make_tables, workspace
):
    sizes = [2, 2, 2, 2, 2, 2, 1, 2]
    offsets = [*accumulate(sizes[:-1], initial=0)]
    linked_pages = [
        page(offset, size, offset < offsets[-1]) for offset, size in zip(offsets, sizes)
    ]
    tables = make_tables(
        searches=[search(1)], search_exchanges=[*linked_pages, page(14, 2, True)]
    )
    client = ServiceClient(RecordedSearches(tables["search_exchanges"]), workspace)
    batches, original_call = [], client.call
    client.call = lambda calls: batches.append(calls) or original_call(calls)
    pages_df = harvest(build_search_criteria(tables), client).pages
    assert sorted_rows(pages_df, "skip", "error") == [
        (offset, None) for offset in offsets
    ]
    assert len(batches) == 6
