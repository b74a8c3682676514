"""Pre-load validation checks for incident files."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from milepost.functions.csv_text import header_names
from milepost.functions.literals import is_in
from milepost.operators.grouping import summarize
from milepost.operators.ordered import OrderedGroups, sum_before
from milepost.operators.skew import salted_join
from milepost.runtime import checkpoint_reliably
from milepost.sources.deliveries import EXPECTED_NAMES, Deliveries


def check_headers(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the position and validation ``finding`` of each file's actual and expected columns."""
    headers = lines.filter("line_no = 1").selectExpr(
        "file_id", f"{header_names('line_text')} AS names"
    )
    finding_expr = f"""CASE
        WHEN column_no IS NULL THEN if(column_name = 'year', 'absent_required', 'absent')
        WHEN NOT array_contains({EXPECTED_NAMES}, column_name) THEN 'unknown'
        WHEN size(names) - size(array_remove(names, column_name)) > 1 THEN 'repeated'
        ELSE 'ok'
    END"""
    return (
        files.join(headers, "file_id", "left")
        .selectExpr("file_id", "coalesce(names, array()) AS names")
        .selectExpr(
            "*", f"explode(array_union(names, {EXPECTED_NAMES})) AS column_name"
        )
        .selectExpr(
            "file_id",
            "column_name",
            "nullif(int(array_position(names, column_name)), 0) AS column_no",
            f"{finding_expr} AS finding",
        )
    )


def check_years(deliveries: Deliveries, open_years: Collection[int]) -> DataFrame:
    """Count delivered records and files per year, and flag whether each year is open."""
    file_counts = summarize(deliveries.years(), ["year", "file_id"], records="count(*)")
    return summarize(
        file_counts,
        ["year"],
        is_open=is_in("year", open_years),
        record_count="sum(records)",
        file_count="count(*)",
    )


def find_duplicate_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Map each delivered file to the earliest file with identical lines and flag duplicates."""
    fingerprints = checkpoint_reliably(
        files.join(compute_file_fingerprints(lines), "file_id")
    )
    dedup_keys = ["fingerprint", "line_count"]
    originals = summarize(
        fingerprints, dedup_keys, original_file_id="min((arrived_at, file_id)).file_id"
    )
    return salted_join(fingerprints, originals, dedup_keys).selectExpr(
        "file_id",
        "original_file_id",
        "file_id <> original_file_id AS is_resent",
        "line_count",
    )


def compute_file_fingerprints(lines: DataFrame) -> DataFrame:
    """Compute each file's order-sensitive 120-bit ``fingerprint`` and its ``line_count``.

    Each line is hashed with its position and the hashes are XORed, so no text is shuffled and no
    file is reassembled. Only files with gaps in their line numbers need to be ranked first.
    """
    fingerprints = checkpoint_reliably(_aggregate_line_hashes(lines, "line_no"))
    files_with_gaps = fingerprints.filter("NOT gapless").select("file_id")
    if files_with_gaps.isEmpty():
        return fingerprints.drop("gapless")
    unranked_lines = salted_join(lines, files_with_gaps, ["file_id"], "left_semi")
    ranked_lines = OrderedGroups(lines, ["file_id"], ["line_no"]).scan(
        unranked_lines, before=sum_before("1")
    )
    return (
        fingerprints.filter("gapless")
        .union(_aggregate_line_hashes(ranked_lines, "before + 1"))
        .drop("gapless")
    )


def _aggregate_line_hashes(lines: DataFrame, position_expr: str) -> DataFrame:
    digest_expr = (
        f"sha2(concat(string({position_expr}), ':', line_text), 256) AS digest"
    )
    first_half, second_half = (
        f"hex(bit_xor(bigint(conv(substr(digest, {start}, 15), 16, 10))))"
        for start in (1, 16)
    )
    return summarize(
        lines.selectExpr("file_id", "line_no", digest_expr),
        ["file_id"],
        fingerprint=f"concat({first_half}, '-', {second_half})",
        line_count="count(*)",
        gapless="min(line_no) = 1 AND max(line_no) = count(*)",
    )
