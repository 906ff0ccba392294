"""CRM API connections. This module runs on executors and has no starloom imports."""

from __future__ import annotations

import json
import os
import re
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from http import HTTPStatus
from http.client import HTTPException
from typing import Any, NamedTuple
from urllib import request as http
from urllib.error import HTTPError
from urllib.parse import urlencode

TOKEN_VARIABLE = "CRM_API_TOKEN"


@dataclass(frozen=True)
class Request:
    """A GET request. `after` is the pagination cursor and `row` is its row in the request table."""

    path: str
    after: str | None
    headers: Mapping[str, str] = field(repr=False)
    row: Mapping[str, Any] = field(repr=False)


class Response(NamedTuple):
    """An HTTP response. Both fields are None if no response was received."""

    status: int | None
    body: str | None


Connection = Callable[[Request], Response]


def token_from_environment() -> str:
    """Read the API token on the executor, keeping it out of query plans and event logs."""
    if TOKEN_VARIABLE not in os.environ:
        raise RuntimeError(f"Set {TOKEN_VARIABLE} in the environment of the executors")
    return os.environ[TOKEN_VARIABLE]


def request_headers(token: str) -> dict[str, str]:
    return {"content-type": "application/json", "authorization": f"Bearer {token}"}


@dataclass(frozen=True)
class HttpConnection:
    """A live API client. Retries rate limit, server and network errors with exponential backoff."""

    base_url: str
    attempts: int = 4
    timeout_seconds: float = 30.0
    first_pause_seconds: float = 1.0

    def __call__(self, request: Request) -> Response:
        response = self._send(request)
        for retry in range(self.attempts - 1):
            if not _is_transient(response.status):
                break
            time.sleep(self.first_pause_seconds * 2**retry)
            response = self._send(request)
        return response

    def _send(self, request: Request) -> Response:
        url = self.base_url.rstrip("/") + request.path
        if request.after is not None:
            url += ("&" if "?" in url else "?") + urlencode({"after": request.after})
        http_request = http.Request(url, method="GET")
        for name, value in request.headers.items():
            # Prevent redirects from leaking the token to another host.
            http_request.add_unredirected_header(name, value)
        try:
            try:
                response = http.urlopen(http_request, timeout=self.timeout_seconds)
            except HTTPError as error:
                response = error
            with response:
                return Response(
                    response.status, response.read().decode(errors="replace")
                )
        except (OSError, HTTPException):
            return Response(None, None)


def _is_transient(status: int | None) -> bool:
    return status in (None, HTTPStatus.TOO_MANY_REQUESTS) or status >= 500


def replay_recording(request: Request) -> Response:
    """Return the response recorded in the request's row. Implements `Connection`."""
    return Response(request.row["recorded_status"], request.row["recorded_body"])


def next_cursor(response: Response) -> str | None:
    """Return the next page's cursor, or None if the response failed, is malformed or has none."""
    if response.status != HTTPStatus.OK:
        return None
    try:
        cursor = json.loads(response.body)["paging"]["next"]["after"]
    except (ValueError, KeyError, TypeError):
        return None
    return None if cursor is None else str(cursor)


def iter_pages(
    row: Mapping[str, Any],
    connection: Connection,
    headers: Mapping[str, str],
    follow_paging: bool,
) -> Iterator[dict[str, Any]]:
    """Yield the requested page and, with `follow_paging`, all subsequent pages.

    A numeric cursor above the current page number becomes the next page number; otherwise the
    number is incremented. A repeated cursor yields a failed page, so the incomplete extract is not
    loaded.
    """
    page_no = row["page_no"]
    cursor = row["after"]
    visited = set()
    while cursor not in visited:
        visited.add(cursor)
        response = connection(Request(row["path"], cursor, headers, row))
        yield {"page_no": page_no, "cursor": cursor} | response._asdict()
        cursor = next_cursor(response) if follow_paging else None
        if cursor is None:
            return
        page_no = max(
            page_no + 1, int(cursor) if re.fullmatch("[0-9]{1,18}", cursor) else 0
        )
    yield {
        "page_no": page_no,
        "cursor": cursor,
        "status": None,
        "body": "The cursors form a loop",
    }
