"""Client for the paginated API that sends HTTP requests from the executors."""

from __future__ import annotations

from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from milepost.functions.json_pages import parse_page_envelope
from milepost.runtime import stage
from milepost.schemas import TEXT, make_struct
from milepost.sources.http_pages import HttpTransport, Transport, read_fetches
from milepost.sources.pages import with_objects
from milepost.sources.service import STEPS_SCHEMA, PaginationResult

STEPS_WITH_BODY_SCHEMA = make_struct(*STEPS_SCHEMA, body=TEXT)


class LiveService:
    """Runs fetches in parallel, using at most ``connections`` connections.

    Each page links to the next, so a single fetch is sequential: split a large download into
    several fetches, for example by county. Pages are staged in the shared directory as they arrive,
    so downstream steps never resend requests, and a retried task repeats only its own fetches.
    """

    def __init__(self, transport: Transport | None = None, connections: int = 16):
        self._transport = transport or HttpTransport()
        self._connections = connections

    def limited_to(self, fetches: DataFrame) -> Self:
        """Return ``self``: ``follow`` calls request different pages, so no work can be shared."""
        return self

    def follow(
        self,
        cursors: DataFrame,
        *,
        visited: DataFrame | None = None,
        max_pages: int | None = None,
    ) -> PaginationResult:
        """Paginate from each cursor over HTTP. See ``PagedService.follow``."""
        fetch_inputs = cursors
        if visited is not None:
            visited_links = visited.select("fetch_id", "href").join(
                cursors, "fetch_id", "left_semi"
            )
            fetch_inputs = cursors.unionByName(visited_links, allowMissingColumns=True)
        responses = self._request(fetch_inputs, max_pages)
        parsed = responses.selectExpr(
            *STEPS_SCHEMA.names, f"{parse_page_envelope('body')}.objekter AS elements"
        )
        return PaginationResult(stage(with_objects(parsed)))

    def _request(self, fetch_inputs: DataFrame, max_pages: int | None) -> DataFrame:
        fetch_partition = partial(
            read_fetches,
            self._transport,
            max_pages,
            to_arrow_schema(STEPS_WITH_BODY_SCHEMA),
        )
        partitioned = fetch_inputs.repartition(self._connections, "fetch_id")
        ordered = partitioned.sortWithinPartitions("fetch_id", "request_url")
        return ordered.mapInArrow(fetch_partition, STEPS_WITH_BODY_SCHEMA)
