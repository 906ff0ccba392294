"""API extraction tests that run without network access, using a fake token and host."""

import io
import json
from pathlib import Path
from urllib.error import HTTPError, URLError
from urllib.response import addinfourl

import pytest

from starloom.model import CONTACTS, DEALS, ENTITIES
from starloom.quality.jobs import check_pages
from starloom.sources import connections
from starloom.sources.api import (
    fetch_pages,
    build_initial_requests,
    build_replay_requests,
)
from starloom.sources.connections import (
    HttpConnection,
    Request,
    Response,
    replay_recording,
)
from starloom.sources.landing import land_pages, read_landed_pages, log_page_counts
from tests.builders import day, pages, raw_page
from tests.compare import assert_rows, collect_rows

TOKEN = "made-up-token"


def test_pagination_sends_headers_and_does_not_persist_token(spark, tmp_path):
    expected_headers = {
        "content-type": "application/json",
        "authorization": f"Bearer {TOKEN}",
    }

    def fake_api(request):
        if request.headers != expected_headers:
            return Response(401, None)
        if request.after and "deals" in request.path:
            return Response(429, "slow down")
        next_cursor = {None: "b", "b": "c", "c": "b"}[request.after]
        return Response(
            200, json.dumps({"results": [], "paging": {"next": {"after": next_cursor}}})
        )

    requests = build_initial_requests(spark, day(1), [CONTACTS, DEALS])
    fetched = fetch_pages(requests, fake_api, lambda: TOKEN, follow_paging=True)
    land_pages(fetched, str(tmp_path), "json")

    landed = read_landed_pages(spark, str(tmp_path), "json")
    assert_rows(
        landed.select("entity", "page_no", "status"),
        [("contacts", n, 200) for n in range(3)]
        + [("contacts", 3, None), ("deals", 0, 200), ("deals", 1, 429)],
    )
    assert log_page_counts(landed.filter("status <> 200"), "Failed") == [
        ("deals", 429, 1)
    ]
    assert not any(TOKEN in file.read_text() for file in Path(tmp_path).rglob("*.json"))


def test_complete_crawl_passes_page_checks_with_arbitrary_cursors(spark, tmp_path):
    def fake_api(request):
        next_cursor = {None: "100", "100": "x", "x": "7", "7": None}[request.after]
        return Response(
            200, json.dumps({"results": [], "paging": {"next": {"after": next_cursor}}})
        )

    fetched = fetch_pages(
        build_initial_requests(spark, day(1), [DEALS]), fake_api, lambda: TOKEN, True
    )
    land_pages(fetched, f"{tmp_path}/crm_pages.parquet")
    landed = read_landed_pages(spark, f"{tmp_path}/crm_pages.parquet")
    assert_rows(landed.select("page_no"), [(0,), (100,), (101,), (102,)])
    assert_rows(check_pages(spark, str(tmp_path)), [])


def test_initial_requests_use_one_partition_per_entity(spark):
    partition_ids = build_initial_requests(spark, day(1)).selectExpr(
        "spark_partition_id()"
    )
    assert len(collect_rows(partition_ids)) == len(ENTITIES)


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_recorded_responses_land_unchanged(spark, tmp_path, file_format):
    responses = [(200, ""), (200, None), (None, None), (502, 'a\n"b"\\ 😀  ')]
    recorded = [
        raw_page("deals", 31.1, body, n, code)
        for n, (code, body) in enumerate(responses)
    ]
    requests = build_replay_requests(
        pages(spark, *recorded, *recorded, raw_page("tickets", 1, ""))
    )
    land_pages(
        fetch_pages(requests, replay_recording, lambda: TOKEN),
        str(tmp_path),
        file_format,
    )
    landed = read_landed_pages(spark, str(tmp_path), file_format)
    assert_rows(landed.drop("landed_at"), [row[:-1] for row in recorded])


@pytest.fixture
def answer_with(monkeypatch):
    """Provide a helper that stubs urlopen with the given statuses and returns the request log."""

    def stub_responses(*statuses):
        sent_requests = []

        def fake_urlopen(request, timeout):
            status = statuses[len(sent_requests)]
            sent_requests.append(request)
            if status is None:
                raise URLError("no route")
            if status >= 400:
                raise HTTPError(
                    request.full_url, status, "", {}, io.BytesIO(b"refused")
                )
            return addinfourl(
                io.BytesIO("größe".encode()), {}, request.full_url, status
            )

        monkeypatch.setattr(connections.http, "urlopen", fake_urlopen)
        return sent_requests

    return stub_responses


def get(path: str, after: str | None = None) -> Response:
    connection = HttpConnection("https://crm.example/", first_pause_seconds=0)
    return connection(Request(path, after, connections.request_headers(TOKEN), {}))


def test_transient_errors_are_retried(answer_with):
    sent_requests = answer_with(None, 429, 503, 200)
    assert get("/items?kind=a", "x y") == (200, "größe")
    assert sent_requests[-1].full_url == "https://crm.example/items?kind=a&after=x+y"
    assert sent_requests[-1].get_header("Authorization") == f"Bearer {TOKEN}"


def test_persistent_errors_are_returned_as_responses(answer_with):
    assert len(answer_with(401)) == 0 and get("/items") == (401, "refused")
    sent_requests = answer_with(None, None, None, None)
    assert get("/items") == (None, None) and len(sent_requests) == 4


def test_token_is_read_from_environment_and_hidden_from_repr(monkeypatch):
    monkeypatch.delenv(connections.TOKEN_VARIABLE, raising=False)
    with pytest.raises(RuntimeError, match=connections.TOKEN_VARIABLE):
        connections.token_from_environment()
    monkeypatch.setenv(connections.TOKEN_VARIABLE, TOKEN)
    headers = connections.request_headers(connections.token_from_environment())
    assert TOKEN in headers["authorization"] and TOKEN not in repr(
        Request("/", None, headers, {})
    )
