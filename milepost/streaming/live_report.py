"""Incrementally maintain the yearly report as incidents and road objects change.

A stream-stream join cannot retract a pair when an object moves to another link or category.
Instead, the job keeps two kinds of keyed state: each object's current version, and each link's
totals of incidents per year and objects per category. The report delta for a micro-batch is
(incidents after x objects after) - (incidents before x objects before), summed over the affected
links. Only the state for the batch's objects and links is shuffled and written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from milepost.analytics.report import REPORT_KEYS, CATEGORY_LABEL_EXPR, count_per_link
from milepost.jobs.reporting import RunningCounts
from milepost.operators.flatten import VERSION_ORDER, flatten
from milepost.operators.grouping import summarize
from milepost.runtime import cached, run_concurrently, release_staged, stage
from milepost.schemas import BIGINT, INT, LINK_ID_COLUMN, TEXT, TIME, make_struct
from milepost.streaming.run import StreamRun
from milepost.tables.change_log import ChangeLog
from milepost.tables.table import Table

_VERSIONS_SCHEMA = make_struct(
    nvdb_id=BIGINT,
    sist_modifisert=TIME,
    record_id=BIGINT,
    veglenkesekvensid=BIGINT,
    vegkategori=TEXT,
)
# Incident totals have a null category, and object totals have a null year.
_TOTALS_SCHEMA = make_struct(
    veglenkesekvensid=BIGINT, year=INT, vegkategori=TEXT, total=BIGINT, as_of=INT
)


class ReportState:
    """State for the report in ``table``, stored in two sibling tables."""

    def __init__(self, table: Table, fan_in: int = 16):
        objects = table.sibling("objects")
        totals = table.sibling("link_totals")
        self.objects = ChangeLog(
            objects, _VERSIONS_SCHEMA, ["nvdb_id"], VERSION_ORDER, fan_in
        )
        self.totals = ChangeLog(
            totals, _TOTALS_SCHEMA, [LINK_ID_COLUMN, *REPORT_KEYS], ["as_of"], fan_in
        )


def keep_live_report(
    incidents: DataFrame,
    deliveries: DataFrame,
    counts: RunningCounts,
    state: ReportState,
    run: StreamRun,
) -> list[StreamingQuery]:
    """Maintain ``counts`` as the report over all incidents and current objects seen so far."""
    versions = (
        flatten(
            deliveries,
            ["record_id"],
            ["nvdb_id", "sist_modifisert", LINK_ID_COLUMN, "vegkategori"],
        )
        .filter("nvdb_id IS NOT NULL")
        .selectExpr("nvdb_id", *VERSION_ORDER, LINK_ID_COLUMN, CATEGORY_LABEL_EXPR)
    )
    events = versions.unionByName(
        incidents.select(LINK_ID_COLUMN, "year"), allowMissingColumns=True
    )

    def update_report(batch: DataFrame, batch_id: int) -> None:
        if counts.includes(batch_id):
            return
        with cached(batch):
            incoming = batch.filter("nvdb_id IS NOT NULL").select(
                *_VERSIONS_SCHEMA.names
            )
            object_deltas = _compute_object_deltas(
                incoming, state.objects.lookup(incoming, "nvdb_id", batch_id)
            )
            incident_deltas = count_per_link(
                batch.filter("year IS NOT NULL"), "change", ["year"]
            )
            changes = stage(
                object_deltas.unionByName(incident_deltas, allowMissingColumns=True)
            )
            totals = stage(
                _compute_new_totals(
                    changes, state.totals.lookup(changes, LINK_ID_COLUMN, batch_id)
                )
            )
            changed_totals = totals.filter("total <> before").selectExpr(
                "*", f"{batch_id} AS as_of"
            )
            run_concurrently(
                batch.sparkSession,
                lambda: state.objects.add(incoming, batch_id),
                lambda: state.totals.add(changed_totals, batch_id),
            )
        counts.add(_compute_pair_deltas(totals), batch_id)
        release_staged(changes, totals)

    return [run.each_batch(events, "live_report", update_report)]


def _compute_object_deltas(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Count newly current versions minus the versions they supersede, per link and category."""
    version_expr = f"struct({', '.join(_VERSIONS_SCHEMA.names)})"
    all_versions = incoming.selectExpr("*", "false AS is_known").union(
        stored.selectExpr("*", "true")
    )
    objects = summarize(
        all_versions,
        ["nvdb_id"],
        old=f"max({version_expr}) FILTER (WHERE is_known)",
        new=f"max({version_expr})",
    )
    signed_versions = objects.selectExpr(
        "stack(2, new, 1L, old, -1L) AS (version, sign)"
    )
    link_deltas = signed_versions.select(
        f"version.{LINK_ID_COLUMN}", "version.vegkategori", "sign"
    ).dropna()
    return summarize(
        link_deltas, [LINK_ID_COLUMN, "vegkategori"], change="sum(sign)"
    ).filter("change <> 0")


def _compute_new_totals(changes: DataFrame, stored: DataFrame) -> DataFrame:
    return summarize(
        stored.unionByName(changes, allowMissingColumns=True).fillna(
            0, ["total", "change"]
        ),
        [LINK_ID_COLUMN, *REPORT_KEYS],
        before="sum(total)",
        total="sum(total + change)",
    )


def _compute_pair_deltas(totals: DataFrame) -> DataFrame:
    def select_totals(key_column: str, alias: str) -> DataFrame:
        filtered = totals.filter(f"{key_column} IS NOT NULL")
        return filtered.selectExpr(
            LINK_ID_COLUMN, key_column, f"total AS {alias}", f"before AS {alias}_before"
        )

    return summarize(
        select_totals("year", "incidents").join(
            select_totals("vegkategori", "objects"), LINK_ID_COLUMN
        ),
        REPORT_KEYS,
        pair_count="sum(incidents * objects - incidents_before * objects_before)",
    )
