"""Running aggregates over ordered groups that may be too large for one window partition.

A window function processes each group in a single task. To handle skew, hot groups are first split
into blocks at boundaries sampled from the sort key. The window runs within each block, and a small
table of block totals carries the aggregates across blocks. Sampling affects only the boundaries;
the results are exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from milepost.operators.grouping import summarize
from milepost.operators.skew import HotGroups, broadcast_join
from milepost.runtime import checkpoint_reliably

SAMPLES_PER_BLOCK = 20


@dataclass(frozen=True)
class RunningAggregate:
    """SQL templates that define a running aggregate.

    ``fold`` aggregates the ``value`` expression over rows. ``combine`` merges the result within a
    block with the result carried over from the preceding blocks.
    """

    value: str
    fold: str
    combine: str


_LAST_NON_NULL_SQL = "last({}, true)"


def sum_before(value: str) -> RunningAggregate:
    """Define a running sum of ``value`` over the preceding rows; 0 for the first row."""
    return RunningAggregate(
        value, "sum({})", "coalesce({own}, 0) + coalesce({carried}, 0)"
    )


def max_before(value: str) -> RunningAggregate:
    """Define a running maximum of ``value`` over the preceding rows; null for the first row."""
    return RunningAggregate(value, "max({})", "greatest({own}, {carried})")


def last_before(value: str) -> RunningAggregate:
    """Define an aggregate that returns the last non-null ``value`` among the preceding rows.

    Wrap the value in a struct to preserve nulls.
    """
    return RunningAggregate(value, _LAST_NON_NULL_SQL, "coalesce({own}, {carried})")


class OrderedGroups:
    """A skew-aware window, partitioned by ``keys`` and sorted by the ``order`` columns.

    Block boundaries are sampled once from ``rows`` and can be reused for any DataFrame with the
    same key and order columns. Rows with equal sort keys stay in the same block, so ``order``
    should produce few ties.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self._keys = list(keys)
        self._order = list(order)
        self._place = f"struct({', '.join(order)})"
        self._hot = HotGroups.find(rows, keys)
        self._cuts = None if self._hot.pieces is None else self._sample_cuts(rows)

    def scan(
        self,
        rows: DataFrame,
        *,
        backwards: bool = False,
        **aggregations: RunningAggregate,
    ) -> DataFrame:
        """Add a column for each named running aggregate. ``backwards`` reverses the sort order."""
        if self._cuts is None:
            window = _build_preceding_window(self._keys, self._order, backwards)
            return rows.selectExpr(
                "*",
                *(
                    _build_running_column(name, agg, window, "NULL")
                    for name, agg in aggregations.items()
                ),
            )
        block_keys = [*self._keys, "_block"]
        preceding_totals = self._carried(
            self._with_blocks(self._hot_rows(rows)), aggregations, backwards
        )
        window = _build_preceding_window(block_keys, self._order, backwards)
        return broadcast_join(
            self._with_blocks(rows), preceding_totals, block_keys
        ).selectExpr(
            *rows.columns,
            *(
                _build_running_column(name, agg, window, f"_carried_{name}")
                for name, agg in aggregations.items()
            ),
        )

    def _hot_rows(self, rows: DataFrame) -> DataFrame:
        return broadcast_join(rows, self._hot.pieces, self._keys, "left_semi")

    def _sample_cuts(self, rows: DataFrame) -> DataFrame:
        """Sample a sorted array of roughly ``_pieces`` block boundaries for each hot group."""
        sample = self._hot_rows(rows).sample(
            min(1.0, SAMPLES_PER_BLOCK / self._hot.piece_rows)
        )
        sort_keys_expr = f"sort_array(collect_list({self._place}))"
        boundaries_expr = (
            f"filter({sort_keys_expr}, (place, i) -> i % {SAMPLES_PER_BLOCK} = 1)"
        )
        return checkpoint_reliably(summarize(sample, self._keys, _cuts=boundaries_expr))

    def _with_blocks(self, rows: DataFrame) -> DataFrame:
        """Assign each row a block index by binary search over its group's boundaries."""
        rows_with_blocks = broadcast_join(rows, self._cuts, self._keys).selectExpr(
            "*", "0 AS _block"
        )
        for power in reversed(range(self._hot.most_pieces.bit_length())):
            step = 2**power
            after_boundary = f"get(_cuts, _block + {step - 1}) < {self._place}"
            rows_with_blocks = rows_with_blocks.withColumn(
                "_block", expr(f"if({after_boundary}, _block + {step}, _block)")
            )
        return rows_with_blocks.drop("_cuts")

    def _carried(
        self,
        rows_with_blocks: DataFrame,
        aggregations: dict[str, RunningAggregate],
        backwards: bool,
    ) -> DataFrame:
        """Compute the aggregates over all preceding blocks for each block of a hot group."""
        last_value_func = "min_by" if backwards else "max_by"
        agg_exprs = {
            name: (
                f"{last_value_func}({agg.value}, {self._place}) FILTER (WHERE ({agg.value}) IS NOT NULL)"
                if agg.fold == _LAST_NON_NULL_SQL
                else agg.fold.format(agg.value)
            )
            for name, agg in aggregations.items()
        }
        block_totals = summarize(rows_with_blocks, [*self._keys, "_block"], **agg_exprs)
        window = _build_preceding_window(self._keys, ["_block"], backwards)
        carry_exprs = (
            f"{agg.fold.format(name)} {window} AS _carried_{name}"
            for name, agg in aggregations.items()
        )
        return checkpoint_reliably(
            block_totals.selectExpr(*self._keys, "_block", *carry_exprs)
        )


def _build_preceding_window(
    keys: Sequence[str], order: Sequence[str], backwards: bool
) -> str:
    ordering = ", ".join(
        f"{column} {'DESC' if backwards else 'ASC'}" for column in order
    )
    return (
        f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {ordering} "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )


def _build_running_column(
    name: str, agg: RunningAggregate, window: str, carry_expr: str
) -> str:
    within_block_expr = f"{agg.fold.format(agg.value)} {window}"
    return f"{agg.combine.format(own=within_block_expr, carried=carry_expr)} AS {name}"
