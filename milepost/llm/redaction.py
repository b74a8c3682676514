"""Redact text spans using Spark SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame

from milepost.llm.corpus import (
    join_attributes_as_struct,
    get_column_refs,
    bind_once,
    deduplicate_by_key,
    replace_text,
)
from milepost.operators.grouping import summarize


def redact(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Replace each span with its ``replacement``, preserving all documents and columns.

    ``spans`` has ``doc_id`` and the code point offsets ``start`` and ``end`` (exclusive).
    Overlapping spans are merged and use the replacement of the earliest span, preferring the
    longest on ties. Documents without spans are unchanged.
    """
    prev_max_end_expr = (
        "coalesce(max(end) OVER (PARTITION BY doc_id ORDER BY start, end DESC, replacement "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS reached"
    )
    step_expr = "(reached, start, replacement)"
    edits = summarize(
        spans.selectExpr("doc_id", "start", "end", "replacement", prev_max_end_expr),
        ["doc_id"],
        steps=f"sort_array(collect_list({step_expr}) FILTER (WHERE start >= reached))",
        last="max(end)",
    )
    joined, edit_col = join_attributes_as_struct(
        deduplicate_by_key(docs), edits, "left"
    )
    segment_expr = f"concat({_substring_between('_step.reached', '_step.start')}, _step.replacement)"
    prefix_expr = (
        f"array_join(transform({edit_col}.steps, _step -> {segment_expr}), '')"
    )
    redacted_expr = f"concat({prefix_expr}, {_substring_between(f'{edit_col}.last', 'length(text)')})"
    text_expr = bind_once("_wide", "encode(text, 'UTF-32')", redacted_expr)
    return replace_text(joined, text_expr, where=f"{edit_col} IS NOT NULL").select(
        *get_column_refs(docs)
    )


def _substring_between(start: str, end: str) -> str:
    """Build a SQL expression for the text from ``start`` to ``end`` (exclusive).

    UTF-32 is fixed-width, which avoids scanning from the start of the text for each substring.
    """
    slice_expr = f"substr(_wide, int(4 * {start} + 1), int(4 * ({end} - {start})))"
    return f"decode(concat(X'0000FEFF', {slice_expr}), 'UTF-32')"
