"""Exceptions that abort a job before it modifies a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row


class MilepostError(Exception):
    """Base class for this library's exceptions."""


class ColumnError(MilepostError):
    """The input is missing a required column or has a column that is not in the target schema."""


class TableExistsError(MilepostError):
    """The target table already exists and the write mode does not allow it."""


class ValidationError(MilepostError):
    """The input failed validation, so nothing was written to the target.

    All violations are available in ``findings`` and in the table named by ``log``.
    """

    EXAMPLES = 5

    def __init__(
        self,
        message: str,
        violations: DataFrame,
        examples: Sequence[Row],
        log_table: str,
    ):
        example_dicts = [row.asDict() for row in examples]
        super().__init__(
            f"{message}, for example {example_dicts}. All cases are in {log_table}."
        )
        self.findings = violations
        self.log = log_table
