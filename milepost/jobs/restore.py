"""Loading of incidents that may already have IDs and load timestamps, such as from a backup."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, DoubleType

from milepost.functions.coercion import coerce, to_number
from milepost.functions.defaults import incident_defaults
from milepost.functions.literals import is_in
from milepost.jobs.findings import quarantine_and_raise_if_any
from milepost.operators import constraints
from milepost.runtime import cached
from milepost.schemas import INCIDENT_KEY, INCIDENT_REQUIRED, INCIDENTS
from milepost.tables.warehouse import YearlyTable

# Matches infinite and very large doubles as written in backups. Regular loads do not accept them.
_EXTREME_DOUBLE = r"^-?(?:Infinity|\d\.\d+E\d+)\z"


def restore_incidents(
    df: DataFrame, target: YearlyTable, load_time: datetime | None = None
) -> None:
    """Validate ``df`` (typed or string columns) against table constraints and append all or none.

    Supplied IDs and timestamps are preserved; defaults apply only to missing columns. The load is
    rejected if it contains an invalid value, a null in a required column, a closed year, or an
    ``(id, year)`` key that is duplicated or already in the target. All violations are then written
    to ``<target>__refused_rows`` or ``<target>__refused_keys``. Only the year partitions affected
    by the load are read.
    """
    constraints.require_columns(df, ["year"])
    conformed = constraints.conform(
        df, INCIDENTS, incident_defaults(load_time), _parse_stored_value
    )
    is_open_year = is_in("year", target.open_years())
    rejection_reason = f"""CASE
        WHEN invalid IS NOT NULL THEN 'invalid_value'
        WHEN {" OR ".join(f"{name} IS NULL" for name in INCIDENT_REQUIRED)} THEN 'missing_value'
        WHEN NOT {is_open_year} THEN 'closed_year'
    END"""
    with cached(conformed) as batch:
        # This first action scans all partitions in parallel, populating the cache for the checks.
        years = get_distinct_years(batch.filter(is_open_year))
        invalid_rows = batch.selectExpr("*", f"{rejection_reason} AS reason").filter(
            "reason IS NOT NULL"
        )
        quarantine_and_raise_if_any(
            invalid_rows, "Some rows cannot be stored", target, "refused_rows"
        )
        existing = target.read().filter(is_in("year", years))
        key_violations = constraints.find_key_violations(
            batch, INCIDENT_KEY, existing
        ).filter("batch_rows > 0")
        quarantine_and_raise_if_any(
            key_violations, "The load would break the key", target, "refused_keys"
        )
        target.append(batch.drop("invalid"))


def get_distinct_years(incidents: DataFrame) -> list[int]:
    """Return the distinct values of the ``year`` partition column."""
    return [year for (year,) in incidents.select("year").distinct().collect()]


def _parse_stored_value(text: str, kind: DataType) -> str:
    """Parse like ``coerce``, but accept infinite and very large doubles so backups round-trip."""
    if not isinstance(kind, DoubleType):
        return coerce(text, kind)
    return f"if({text} RLIKE r'{_EXTREME_DOUBLE}', try_cast({text} AS double), {to_number(text)})"
