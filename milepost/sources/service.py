"""Common interface to the paginated road-object API, whether live or recorded."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from milepost.functions import urls
from milepost.operators.grouping import summarize
from milepost.operators.skew import prefilter_by_key_hash, salted_join
from milepost.runtime import stage, within_broadcast_limit
from milepost.schemas import BIGINT, BOOLEAN, INT, TEXT, make_struct
from milepost.sources.pages import road_objects

# Columns that identify an object's position within a fetch's results.
OBJECT_POSITION_COLUMNS = ("fetch_id", "page_no", "object_no")
IS_FAILED = "end_reason NOT IN ('last_page', 'empty_page')"
STEPS_SCHEMA = make_struct(
    fetch_id=BIGINT,
    page_no=INT,
    href=TEXT,
    answered=BOOLEAN,
    object_count=INT,
    next_href=TEXT,
    end_reason=TEXT,
)


@dataclass(frozen=True)
class PaginationResult:
    """The result of paginating a set of fetches. Reading it sends no further requests.

    ``steps`` has one row per link followed; the initial request has an empty ``href``.
    A fetch's last step has an ``end_reason``: ``last_page`` or ``empty_page`` if it is complete,
    ``absent_page``, ``loop``, ``request_error`` or ``bad_json`` if it failed.
    The ``objects`` column is either in ``steps`` or in ``contents``, keyed by ``page_id``.
    """

    steps: DataFrame
    contents: DataFrame | None = None

    def of_fetches(self, fetches: DataFrame) -> PaginationResult:
        """Filter the result to ``fetches`` and add their columns to the steps."""
        steps = salted_join(self.steps, fetches, ["fetch_id"])
        return (
            PaginationResult(steps)
            if self.contents is None
            else PaginationResult(stage(steps), self.contents)
        )

    def outcomes(self) -> DataFrame:
        """Summarize each fetch's final status and its page, object and response counts."""
        return summarize(
            self.steps,
            ["fetch_id"],
            end_reason="max(end_reason)",
            is_complete=f"count_if(NOT {IS_FAILED}) > 0",
            page_count="count_if(object_count > 0)",
            object_count="sum(object_count)",
            answered_requests="count_if(answered)",
        )

    def failures(self) -> DataFrame:
        """Return the last step of each failed fetch."""
        return self.steps.filter(IS_FAILED).select(
            "fetch_id", "page_no", "href", "end_reason"
        )

    def pages(self) -> DataFrame:
        """Return the steps for non-empty pages, each with its ``objects``."""
        non_empty_steps = self.steps.filter("object_count > 0")
        if self.contents is None:
            return non_empty_steps
        contents = self.contents.select("page_id", "objects")
        if not within_broadcast_limit(non_empty_steps):
            contents = prefilter_by_key_hash(contents, non_empty_steps, "page_id")
        return contents.join(non_empty_steps, "page_id")

    def objects(self, *keep_columns: str) -> DataFrame:
        """Return nested road objects with ``OBJECT_POSITION_COLUMNS`` and given step columns."""
        return road_objects(self.pages(), [*keep_columns, "fetch_id", "page_no"])


class PagedService(Protocol):
    """Interface for a source of paginated fetch results."""

    def limited_to(self, fetches: DataFrame) -> PagedService:
        """Return a service scoped to ``fetches``, precomputing work that ``follow`` calls share."""

    def follow(
        self,
        cursors: DataFrame,
        *,
        visited: DataFrame | None = None,
        max_pages: int | None = None,
    ) -> PaginationResult:
        """Paginate from each cursor until its fetch ends, or pause after ``max_pages``.

        ``cursors`` has the schema returned by ``build_initial_cursors``. ``visited`` lists the
        ``fetch_id`` and ``href`` of previously read pages; a link to one is reported as a loop.
        """


def build_initial_requests(fetches: DataFrame) -> DataFrame:
    """Build each fetch's initial ``request_url`` and count the options it sends."""
    return fetches.selectExpr(
        "fetch_id",
        f"{urls.first_request_url()} AS request_url",
        f"size({urls.sent_options()}) AS option_count",
    )


def build_initial_cursors(fetches: DataFrame) -> DataFrame:
    """Build each fetch's initial cursor, with an empty ``href`` and ``pages_before`` set to 0."""
    return build_initial_requests(fetches).selectExpr(
        "fetch_id", "request_url", "'' AS href", "0 AS pages_before"
    )
