"""Parse and validate the headers and records of delivered incident files.

Files are stored as rows of text, so one large file is parsed with the same parallelism as many
small ones.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame

from milepost.functions import csv_text
from milepost.functions.coercion import coerce
from milepost.functions.literals import is_in, literal
from milepost.operators.grouping import summarize
from milepost.operators.skew import HotGroups
from milepost.runtime import stage, within_broadcast_limit
from milepost.schemas import INCIDENT_FIELDS

FIELDS = tuple(INCIDENT_FIELDS.names)
EXPECTED_NAMES = f"array({', '.join(map(literal, FIELDS))})"
HAS_VALID_HEADER = "names IS NOT NULL AND header_fault IS NULL"
MISSING_OR_EMPTY_SQL = "if(size IS NULL, 'missing', 'empty')"

_IS_RECORD = "line_no > 1 AND line_text <> ''"
_UNKNOWN_NAMES = f"array_except(names, {EXPECTED_NAMES})"
_HEADER_ERROR_SQL = f"""CASE
    WHEN size(names) = 0 THEN 'no header'
    WHEN NOT array_contains(names, 'year') THEN 'no year column'
    WHEN size({_UNKNOWN_NAMES}) > 0 THEN 'unknown columns ' || to_json({_UNKNOWN_NAMES})
    WHEN size(array_distinct(names)) < size(names) THEN 'repeated column'
END"""


class Deliveries:
    """Delivered ``files``, listed by ``file_id`` and ``file_path``, with content in ``lines``.

    If ``files`` is omitted, all files in ``lines`` are included. A listed file with no lines is
    treated as empty if the listing has a ``size`` for it, and as missing otherwise.
    """

    def __init__(self, lines: DataFrame, files: DataFrame | None = None):
        self.lines = lines
        self._listed = files

    @property
    def files(self) -> DataFrame:
        """The ``file_id``, ``file_path`` and ``size`` (null if unknown) of each delivery."""
        listing = self.manifest if self._listed is None else self._listed
        size_expr = "size" if "size" in listing.columns else "bigint(NULL) AS size"
        return listing.selectExpr("file_id", "file_path", size_expr)

    def among(self, file_ids: DataFrame, how: str = "left_semi") -> Deliveries:
        """Keep the deliveries matching ``file_ids``, or exclude them with ``left_anti``."""
        return Deliveries(self.lines, self.files.join(file_ids, "file_id", how))

    @cached_property
    def manifest(self) -> DataFrame:
        """Each file's ``record_count``, header ``names`` and ``header_fault``, if any.

        All three are null for a listed file with no lines.
        """
        counts = summarize(
            self.lines, ["file_id"], record_count=f"count_if({_IS_RECORD})"
        )
        headers = self.lines.filter("line_no = 1").selectExpr(
            "file_id", "line_text AS header"
        )
        file_stats = counts.join(headers, "file_id", "left").fillna({"header": ""})
        validated = file_stats.selectExpr(
            "file_id", "record_count", f"{csv_text.header_names('header')} AS names"
        ).selectExpr("*", f"{_HEADER_ERROR_SQL} AS header_fault")
        if self._listed is None:
            return stage(
                validated.selectExpr(
                    "*", "string(NULL) AS file_path", "bigint(NULL) AS size"
                )
            )
        return stage(self.files.join(validated, "file_id", "left"))

    def records(self, manifest_filter: str) -> DataFrame:
        """Parse records from files matching ``manifest_filter``, mapping fields by header name.

        Each incident column is returned both typed and as a string in ``raw_<column>``; both are
        null for a missing field or a null token. ``malformed`` flags an unclosed quote or extra
        fields.
        """
        column_positions = self.manifest.filter(manifest_filter).selectExpr(
            "file_id",
            "size(names) AS _width",
            *(
                f"int(array_position(names, '{name}')) - 1 AS _at_{name}"
                for name in FIELDS
            ),
        )
        malformed_expr = (
            f"size(_fields) > _width OR {csv_text.has_unclosed_quote('line_text')}"
        )
        raw_exprs = (
            f"{csv_text.null_if_token(f'get(_fields, _at_{n})')} AS raw_{n}"
            for n in FIELDS
        )
        typed_exprs = (
            f"{coerce(f'raw_{f.name}', f.dataType)} AS {f.name}"
            for f in INCIDENT_FIELDS
        )
        # Split inside a generator so that predicate pushdown cannot re-evaluate the split.
        return (
            self.join_files(self.lines.filter(_IS_RECORD), column_positions)
            .selectExpr(
                "*", f"explode(array({csv_text.split_fields('line_text')})) AS _fields"
            )
            .selectExpr(
                "file_id",
                "line_no",
                "line_text",
                f"{malformed_expr} AS malformed",
                *raw_exprs,
            )
            .selectExpr("*", *typed_exprs)
        )

    def scan(self) -> DataFrame:
        """Return typed records with their file id, plus one row for each file that yields none.

        These placeholder rows have a null ``line_no`` and the reason in ``file_fault``.
        """
        error_expr = f"""CASE
            WHEN names IS NULL THEN {MISSING_OR_EMPTY_SQL}
            ELSE coalesce(header_fault, if(record_count = 0, 'no records', NULL))
        END"""
        file_errors = self.manifest.selectExpr(
            "file_id", f"{error_expr} AS file_fault"
        ).dropna()
        records = self.records(HAS_VALID_HEADER).select(
            "file_id", "line_no", "malformed", *FIELDS
        )
        return records.unionByName(file_errors, allowMissingColumns=True)

    def checked_records(self, open_years: Collection[int]) -> DataFrame:
        """Return typed records from files with a valid header, each with its ``violations``.

        A violation has ``column_name``, ``reason`` and ``raw_value``. A malformed record has a
        single violation, for the column ``*``.
        """
        field_checks = ", ".join(
            _build_field_violation_sql(name, open_years) for name in FIELDS
        )
        violations_expr = f"""if(
            malformed,
            array(('*' AS column_name, 'malformed' AS reason, line_text AS raw_value)),
            array_compact(array({field_checks})))"""
        return self.records(HAS_VALID_HEADER).selectExpr(
            "file_id",
            "line_no",
            "line_text",
            *FIELDS,
            f"{violations_expr} AS violations",
        )

    def years(self) -> DataFrame:
        """Return ``file_id`` and ``year`` per record with a valid year, even in invalid files."""
        has_single_year_column = "size(names) - size(array_remove(names, 'year')) = 1"
        records_with_year = self.records(has_single_year_column).filter(
            "NOT malformed AND year IS NOT NULL"
        )
        return records_with_year.select("file_id", "year")

    def join_files(
        self, lines_df: DataFrame, files_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join line-level to file-level rows on ``file_id``, handling skew from large files."""
        if within_broadcast_limit(files_df):
            return lines_df.join(files_df, "file_id", how)
        return self._large_files.join(lines_df, files_df, how)

    @cached_property
    def _large_files(self) -> HotGroups:
        return HotGroups.of(self.manifest.select("file_id", "record_count"))


def _build_field_violation_sql(name: str, open_years: Collection[int]) -> str:
    rules = {"invalid_value": f"raw_{name} IS NOT NULL AND {name} IS NULL"}
    if name == "year":
        rules |= {
            "missing_year": "year IS NULL",
            "closed_year": f"NOT {is_in(name, open_years)}",
        }
    violation_template = (
        f"('{name}' AS column_name, '{{}}' AS reason, raw_{name} AS raw_value)"
    )
    cases = (
        f"WHEN {condition} THEN {violation_template.format(reason)}"
        for reason, condition in rules.items()
    )
    return f"CASE {' '.join(cases)} END"
