"""Interval queries over many independent lines, without comparing all pairs on a line.

Intervals have the columns ``line``, ``start``, ``stop`` and ``owner``. Lines with few intervals are
searched directly. On a hot line, the endpoints are ranked to divide the line into slots, and each
interval is decomposed into O(log n) aligned runs of slots, as in a segment tree. An interval
contains a slot if and only if one of its runs contains that slot, so the query reduces to an
equi-join on the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from milepost.operators.grouping import summarize
from milepost.operators.ordered import OrderedGroups, max_before, sum_before
from milepost.operators.skew import (
    find_hot_keys,
    many_to_many_join,
    split_by_keys,
    salted_join,
)
from milepost.runtime import checkpoint_reliably, stage

# A line with at most this many intervals is searched directly.
MAX_DIRECT_INTERVALS = 256

_RUN_KEYS = ["line", "level", "run"]


def compute_point_coverage(points: DataFrame, intervals: DataFrame) -> DataFrame:
    """Aggregate the intervals covering each point (``line``, ``position``), endpoints included.

    Adds ``owners``, the number of distinct owners that cover the point, and ``best``, the maximum
    ``merit`` of the covering intervals. ``intervals`` is read more than once.
    """
    hot_lines = find_hot_keys(intervals, ["line"], MAX_DIRECT_INTERVALS)
    if hot_lines is None:
        return _compute_coverage_directly(points, intervals)
    hot_intervals, regular_intervals = split_by_keys(intervals, hot_lines)
    hot_points, regular_points = split_by_keys(points, hot_lines)
    return _compute_coverage_directly(regular_points, regular_intervals).unionByName(
        _compute_coverage_by_runs(hot_points, hot_intervals)
    )


def find_conflicting_overlaps(intervals: DataFrame) -> DataFrame:
    """Find pairs of intervals that overlap by a positive length and differ in ``value``.

    Returns ``line`` and the structs ``one`` and ``other``. The cost scales with the number of
    conflicts, not with overlaps that share a value. ``intervals`` is read more than once.
    """
    intervals = intervals.filter("start < stop AND value IS NOT NULL")
    hot_lines = find_hot_keys(intervals, ["line"], MAX_DIRECT_INTERVALS)
    if hot_lines is None:
        return _find_conflicts_directly(intervals)
    hot_intervals, regular_intervals = split_by_keys(intervals, hot_lines)
    return _find_conflicts_directly(regular_intervals).unionByName(
        _find_conflicts_by_runs(hot_intervals)
    )


def find_gaps(intervals: DataFrame) -> DataFrame:
    """Return the ``line``, ``start`` and ``stop`` of each uncovered gap between intervals."""
    longest_per_start = summarize(intervals, ["line", "start"], stop="max(stop)")
    with_max_stop = OrderedGroups(intervals, ["line"], ["start"]).scan(
        longest_per_start, reach=max_before("stop")
    )
    return with_max_stop.filter("reach < start").selectExpr(
        "line", "reach AS start", "start AS stop"
    )


def build_adjacency_edges(intervals: DataFrame) -> DataFrame:
    """Build edges (``a``, ``b``) between the owners of touching intervals with the same ``value``.

    Each interval is linked only to the preceding interval with the greatest ``stop``. This gives
    the same connected components as linking all touching pairs, with at most one edge per interval.
    """
    ordered_groups = OrderedGroups(intervals, ["line", "value"], ["start", "owner"])
    return (
        ordered_groups.scan(intervals, furthest=max_before("struct(stop, owner)"))
        .filter("start <= furthest.stop AND owner <> furthest.owner")
        .selectExpr("furthest.owner AS a", "owner AS b")
    )


def _compute_coverage_directly(points: DataFrame, intervals: DataFrame) -> DataFrame:
    intervals_by_line = summarize(
        intervals, ["line"], _all="collect_list((start, stop, owner, merit))"
    )
    covering_expr = "filter(_all, i -> i.start <= position AND position <= i.stop)"
    return (
        salted_join(points, intervals_by_line, ["line"], "left")
        .selectExpr(*points.columns, f"{covering_expr} AS _covering")
        .selectExpr(
            *points.columns,
            "coalesce(array_size(array_distinct(_covering.owner)), 0) AS owners",
            "array_max(_covering.merit) AS best",
        )
    )


def _compute_coverage_by_runs(points: DataFrame, intervals: DataFrame) -> DataFrame:
    point_events = points.selectExpr(
        "line", "position", "1 AS turn", "xxhash64(*) AS tie", "struct(*) AS point"
    )
    endpoints = _explode_endpoints(intervals, "merit", start_turn=0, stop_turn=2)
    ranked_events = _assign_slots(
        endpoints.unionByName(point_events, allowMissingColumns=True)
    )
    point_events = ranked_events.filter("point IS NOT NULL").select(
        "line", "slot", "point"
    )

    # Count each owner once: slots already covered by an earlier interval of the same owner
    # contribute only their merit.
    spans = _compute_slot_spans(ranked_events).selectExpr(
        "line", "low", "high", "span.owner", "span.merit"
    )
    owner_spans = OrderedGroups(spans, ["line", "owner"], ["low"]).scan(
        spans, taken=max_before("high")
    )
    segments = owner_spans.selectExpr(
        "line",
        "merit",
        """stack(2, low, least(high, coalesce(taken, low)), 0, greatest(low, taken), high, 1)
            AS (low, high, counts)""",
    )
    run_coverage = summarize(
        _decompose_into_runs(segments),
        _RUN_KEYS,
        owners="sum(counts)",
        best="max(merit)",
    )

    slot_runs = _find_containing_runs(
        checkpoint_reliably(point_events.select("line", "slot").distinct())
    )
    slot_coverage = summarize(
        salted_join(slot_runs, run_coverage, _RUN_KEYS),
        ["line", "slot"],
        owners="sum(owners)",
        best="max(best)",
    )
    return salted_join(
        point_events, slot_coverage, ["line", "slot"], "left"
    ).selectExpr("point.*", "int(coalesce(owners, 0)) AS owners", "best")


def _find_conflicts_directly(intervals: DataFrame) -> DataFrame:
    intervals_by_line = summarize(
        intervals, ["line"], spans="collect_list((start, stop, owner, value))"
    )
    conflicts_expr = "filter(spans, o -> one.value < o.value AND one.start < o.stop AND o.start < one.stop)"
    return intervals_by_line.selectExpr(
        "line", "spans", "explode(spans) AS one"
    ).selectExpr("line", "one", f"explode({conflicts_expr}) AS other")


def _find_conflicts_by_runs(intervals: DataFrame) -> DataFrame:
    """Find conflicts by joining each interval's start slot to the runs that contain it.

    Each pair is found once, because exactly one of two overlapping spans starts inside the other.
    """
    spans = checkpoint_reliably(
        _compute_slot_spans(
            _assign_slots(
                _explode_endpoints(intervals, "value", start_turn=1, stop_turn=0)
            )
        )
    )
    runs = _decompose_into_runs(spans).selectExpr(
        *_RUN_KEYS, "span.value", "span AS one"
    )
    start_runs = _find_containing_runs(
        spans.selectExpr("line", "low - 1 AS slot", "span AS other")
    )
    run_values = runs.select(*_RUN_KEYS, "value").distinct()
    conflicting_starts = checkpoint_reliably(
        salted_join(start_runs, run_values, _RUN_KEYS).filter("value <> other.value")
    )
    return many_to_many_join(conflicting_starts, runs, [*_RUN_KEYS, "value"]).select(
        "line", "one", "other"
    )


def _explode_endpoints(
    intervals: DataFrame, extra_column: str, *, start_turn: int, stop_turn: int
) -> DataFrame:
    """Return one row per interval endpoint. At equal positions, the lower ``turn`` sorts first."""
    return intervals.selectExpr(
        "line",
        f"stack(2, start, {start_turn}, stop, {stop_turn}) AS (position, turn)",
        "xxhash64(owner) AS tie",
        f"struct(start, stop, owner, {extra_column}) AS span",
    )


def _assign_slots(events: DataFrame) -> DataFrame:
    """Assign each event a ``slot``: the number of interval endpoints preceding it on its line."""
    events = stage(events)
    ordered_groups = OrderedGroups(events, ["line"], ["position", "turn", "tie"])
    return stage(ordered_groups.scan(events, slot=sum_before("int(span IS NOT NULL)")))


def _compute_slot_spans(ranked_events: DataFrame) -> DataFrame:
    """Return each interval's slot range, from ``low`` (inclusive) to ``high`` (exclusive)."""
    endpoints = ranked_events.filter("span IS NOT NULL")
    return summarize(
        endpoints, ["line", "span"], low="min(slot) + 1", high="max(slot) + 1"
    )


def _decompose_into_runs(spans: DataFrame) -> DataFrame:
    """Split each span into the fewest aligned runs. Run r of a level starts at slot r * 2^level."""
    return (
        spans.filter("low < high")
        .selectExpr("*", "explode(sequence(0, length(bin(high - low)) - 1)) AS level")
        .selectExpr(
            "*",
            "shiftright(low - 1, level) + 1 AS _from",
            "shiftright(high, level) AS _until",
        )
        .filter("_from < _until")
        .selectExpr(
            "*",
            "stack(2, _from, _from & 1, _until - 1, _until & 1) AS (run, _unpaired)",
        )
        .filter("_unpaired = 1")
        .drop("_from", "_until", "_unpaired")
    )


def _find_containing_runs(slots: DataFrame) -> DataFrame:
    """Return each slot's containing run per level. Runs containing slot 0 are never in a span."""
    slot_levels = slots.selectExpr(
        "*", "explode(sequence(0, length(bin(slot)) - 1)) AS level"
    )
    return slot_levels.selectExpr("*", "shiftright(slot, level) AS run")
