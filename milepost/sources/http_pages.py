"""Executor-side functions for fetching pages over HTTP."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import count, islice

import pyarrow as pa

from milepost.runtime import register_module_by_value

register_module_by_value(__name__)

# Pin the API response format to the version that the schemas describe.
ACCEPT = "application/vnd.vegvesen.nvdb-v3-rev1+json"
# Transient HTTP errors that may succeed on retry.
RETRIED_STATUSES = (429, 500, 502, 503, 504)

# Takes a fetch id and a URL and returns (status, body); both are None if there is no response.
Transport = Callable[[int, str], tuple[int | None, str | None]]


@dataclass
class HttpTransport:
    """Sends GETs with the versioned Accept header, a timeout in seconds, and retry with backoff."""

    timeout: float = 60.0
    retries: int = 4
    backoff: float = 1.0

    def __call__(self, fetch_id: int, url: str) -> tuple[int | None, str | None]:
        try:
            response = self.session.get(
                url, headers={"Accept": ACCEPT}, timeout=self.timeout
            )
        except OSError:
            return None, None
        return response.status_code, response.content.decode(
            "utf-8-sig", errors="replace"
        )

    @cached_property
    def session(self):
        """The task's HTTP session, created lazily. Only live fetches require ``requests``."""
        import requests
        from requests.adapters import HTTPAdapter, Retry

        retry = Retry(
            self.retries,
            backoff_factor=self.backoff,
            status_forcelist=RETRIED_STATUSES,
            raise_on_status=False,
        )
        session = requests.Session()
        for scheme in ("http://", "https://"):
            session.mount(scheme, HTTPAdapter(max_retries=retry))
        return session


def read_fetches(
    transport: Transport,
    max_pages: int | None,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Paginate from each cursor, yielding one page at a time.

    A fetch's visited links must directly precede its cursor, as rows with a null ``request_url``.
    """
    visited = set()
    for batch in batches:
        for row in batch.to_pylist():
            if row["request_url"] is None:
                visited.add(row["href"])
                continue
            for step in islice(_iter_fetch_steps(transport, row, visited), max_pages):
                yield pa.RecordBatch.from_pylist([step], schema)
            visited = set()


def _iter_fetch_steps(
    transport: Transport, cursor: dict, visited: set[str]
) -> Iterator[dict]:
    href = cursor["href"]
    for page_no in count(cursor["pages_before"] + 1):
        step = {
            "fetch_id": cursor["fetch_id"],
            "page_no": page_no,
            "href": href,
            "object_count": 0,
        }
        if href in visited:
            yield step | {"answered": False, "end_reason": "loop"}
            return
        visited.add(href)
        status, body = transport(cursor["fetch_id"], href or cursor["request_url"])
        step |= {"answered": status is not None} | _parse_response(status, body)
        yield step
        if step["end_reason"]:
            return
        href = step["next_href"]


def _parse_response(status: int | None, body: str | None) -> dict:
    if status != 200:
        return {"end_reason": "request_error"}
    try:
        # NaN and Infinity are not valid JSON; ``int`` rejects them with a ValueError.
        page = json.loads(body or "", parse_constant=int)
    except ValueError:
        page = None
    if not isinstance(page, dict):
        return {"end_reason": "bad_json"}
    objects = page.get("objekter")
    if not objects or not isinstance(objects, list):
        return {"end_reason": "empty_page"}
    result = {"object_count": len(objects), "body": body}
    match page:
        case {"metadata": {"neste": {"href": str(next_href)}}} if next_href:
            return result | {"next_href": next_href, "end_reason": None}
    return result | {"end_reason": "last_page"}
