"""Replay the paginated API from a table of recorded responses."""

from __future__ import annotations

from typing import Self

from pyspark.sql import DataFrame

from milepost.operators.chains import follow_chains
from milepost.operators.skew import prefilter_by_key_hash
from milepost.runtime import stage
from milepost.sources import pages
from milepost.sources.service import PaginationResult

_END_REASON_SQL = """CASE
    WHEN revisited THEN 'loop'
    WHEN detail IS NULL THEN 'absent_page'
    WHEN detail.fault IS NOT NULL THEN detail.fault
    WHEN detail.object_count = 0 THEN 'empty_page'
    WHEN next IS NULL THEN 'last_page'
    WHEN closes_loop THEN 'loop'
END"""


class RecordedService:
    """Replays fetches against recorded pages, using the earliest response for each link.

    Pages of the requested fetches are parsed once, in the tasks that read them, regardless of skew
    across fetches. Response bodies are never shuffled. Set ``links_only`` to skip the objects when
    only fetch outcomes are needed.
    """

    def __init__(self, recorded: DataFrame, *, links_only: bool = False):
        self._recorded = recorded
        self._links_only = links_only

    def limited_to(self, fetches: DataFrame) -> ParsedRecording:
        """Parse the pages of ``fetches``. Pages with an empty-string ``href`` are unreachable."""
        reachable = self._recorded.filter("NOT href <=> ''").fillna({"href": ""})
        parsed = pages.with_objects(
            pages.parse_pages(prefilter_by_key_hash(reachable, fetches, "fetch_id"))
        )
        link_columns = [
            "page_id",
            "fetch_id",
            "href",
            "fault",
            "object_count",
            "next_href",
        ]
        return ParsedRecording(
            stage(parsed.select(*link_columns, *["objects"] * (not self._links_only)))
        )

    def follow(
        self,
        cursors: DataFrame,
        *,
        visited: DataFrame | None = None,
        max_pages: int | None = None,
    ) -> PaginationResult:
        """Paginate from each cursor through the recorded pages. See ``PagedService.follow``."""
        return self.limited_to(cursors).follow(
            cursors, visited=visited, max_pages=max_pages
        )


class ParsedRecording:
    """Staged links and objects from recorded pages. Pagination reads only the links."""

    def __init__(self, parsed: DataFrame):
        self._parsed = parsed

    def limited_to(self, fetches: DataFrame) -> Self:
        """Return ``self``, since the pages are already parsed."""
        return self

    def follow(
        self,
        cursors: DataFrame,
        *,
        visited: DataFrame | None = None,
        max_pages: int | None = None,
    ) -> PaginationResult:
        """Traverse the page links from each cursor. See ``PagedService.follow``."""
        start_nodes = cursors.selectExpr(
            "fetch_id AS chain", "href AS node", "pages_before + 1 AS step"
        )
        traversal = follow_chains(
            start_nodes, self._links(visited), max_pages
        ).selectExpr("*", "chain AS fetch_id", "node AS href")
        if visited is None:
            traversal = traversal.selectExpr("*", "false AS revisited")
        else:
            visited_links = visited.selectExpr("fetch_id", "href", "true AS revisited")
            traversal = traversal.join(visited_links, ["fetch_id", "href"], "left")
        steps = stage(
            traversal.selectExpr(
                "fetch_id",
                "step AS page_no",
                "href",
                "detail IS NOT NULL AS answered",
                "coalesce(detail.object_count, 0) AS object_count",
                "next AS next_href",
                f"{_END_REASON_SQL} AS end_reason",
                "detail.page_id",
            )
        )
        return PaginationResult(steps, self._parsed)

    def _links(self, visited: DataFrame | None) -> DataFrame:
        unvisited = self._parsed
        if visited is not None:
            unvisited = unvisited.join(visited, ["fetch_id", "href"], "left_anti")
        return unvisited.selectExpr(
            "fetch_id AS chain",
            "href AS node",
            "next_href AS next",
            "struct(page_id, fault, object_count) AS detail",
        )
