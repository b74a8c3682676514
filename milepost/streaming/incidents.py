"""Streaming jobs that load incident files and aggregate incidents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from milepost.analytics.report import (
    count_objects_by_link_label,
    count_pairs_from_labels,
)
from milepost.jobs.load import load_once
from milepost.jobs.reporting import RunningCounts
from milepost.operators.grouping import summarize
from milepost.operators.skew import prefilter_by_key_hash
from milepost.runtime import release_staged, stage, within_broadcast_limit
from milepost.schemas import LINK_ID_COLUMN
from milepost.sources.deliveries import Deliveries
from milepost.streaming.run import StreamRun
from milepost.tables.table import Table
from milepost.tables.warehouse import YearlyTable


def load_arriving_files(
    files: DataFrame,
    read_lines: Callable[[], DataFrame],
    target: YearlyTable,
    run: StreamRun,
) -> list[StreamingQuery]:
    """Validate and append each incoming file exactly once; see ``load_once`` for the journal.

    ``read_lines`` is called for each micro-batch to pick up newly landed lines.
    """

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        min_file_id, max_file_id = summarize(
            batch, [], lowest="min(file_id)", highest="max(file_id)"
        ).first()
        if min_file_id is not None:
            # The range filter is pushed down to the scan, which can skip many unrelated deliveries.
            lines = read_lines().filter(
                f"file_id BETWEEN {min_file_id} AND {max_file_id}"
            )
            lines = stage(prefilter_by_key_hash(lines, batch, "file_id"))
            load_once(Deliveries(lines, batch), target)
            release_staged(lines)

    return [run.each_batch(files, "incident_files", load_batch)]


def count_arriving_incidents(
    incidents: DataFrame, speed_limits: DataFrame, counts: RunningCounts, run: StreamRun
) -> list[StreamingQuery]:
    """Add each micro-batch's pair counts to the running counts per year and category.

    Each batch is aggregated by link before joining to the speed limits. Joining the stream directly
    would send all incidents for a hot key to one task. If the speed limits are too large to
    broadcast, they are prefiltered to the batch's links before the shuffle.
    """
    labels = stage(count_objects_by_link_label(speed_limits))

    def update_counts(batch: DataFrame, batch_id: int) -> None:
        if not counts.includes(batch_id):
            batch_labels = (
                labels
                if within_broadcast_limit(labels)
                else prefilter_by_key_hash(labels, batch, LINK_ID_COLUMN)
            )
            counts.add(count_pairs_from_labels(batch, batch_labels), batch_id)

    return [
        run.each_batch(
            incidents.select(LINK_ID_COLUMN, "year"), "pair_counts", update_counts
        )
    ]


def summarize_daily_loads(incidents: DataFrame) -> DataFrame:
    """Return total, earlier-year and missing-link row counts and the oldest year per load date."""
    return summarize(
        incidents,
        ["date(created_at) AS load_day"],
        row_count="count(*)",
        late_count="count_if(year < year(created_at))",
        no_link_count=f"count_if({LINK_ID_COLUMN} IS NULL)",
        oldest_year="min(year)",
    )


def monitor_daily_loads(
    incidents: DataFrame, target: Table, run: StreamRun
) -> list[StreamingQuery]:
    """Maintain ``summarize_daily_loads`` in ``target``. The state is one row per calendar day."""
    daily_summary = summarize_daily_loads(incidents)
    target.create(daily_summary.schema)

    def overwrite_target(snapshot: DataFrame, batch_id: int) -> None:
        target.replace(snapshot)

    return [run.each_batch(daily_summary, "daily_loads", overwrite_target, "complete")]
