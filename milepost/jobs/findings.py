"""Helpers for recording data quality issues in queryable quarantine tables."""

from __future__ import annotations

import logging
from contextlib import AbstractContextManager
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from milepost.errors import ValidationError
from milepost.functions.literals import literal
from milepost.runtime import alongside
from milepost.tables.table import Table

logger = logging.getLogger(__name__)


def quarantine(df: DataFrame, target: Table, suffix: str) -> None:
    """Append ``df`` to the table ``<target>__<suffix>`` with a ``found_at`` timestamp."""
    log_table = target.sibling(suffix)
    log_table.append(df.selectExpr("*", f"{literal(datetime.now(UTC))} AS found_at"))
    logger.info("Recorded %s in %s", suffix.replace("_", " "), log_table.name)


def quarantine_and_raise_if_any(
    violations: DataFrame, message: str, target: Table, suffix: str
) -> None:
    """If there are any violations, quarantine them all and raise ``ValidationError``."""
    if examples := violations.take(ValidationError.EXAMPLES):
        quarantine(violations, target, suffix)
        raise ValidationError(
            message, violations, examples, target.sibling(suffix).name
        )


def quarantine_in_background(
    df: DataFrame, target: Table, suffix: str
) -> AbstractContextManager[None]:
    """Run ``quarantine`` concurrently with a ``with`` block, finishing even if the block raises."""
    return alongside(target.spark, lambda: quarantine(df, target, suffix))
