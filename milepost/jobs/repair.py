"""Deduplication of the incident table after files were loaded more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from milepost.jobs.findings import quarantine
from milepost.operators.grouping import summarize
from milepost.runtime import stage
from milepost.schemas import INCIDENT_FIELDS, INCIDENT_KEY, INCIDENTS
from milepost.tables.table import Table


def deduplicate_incidents(incidents: DataFrame) -> DataFrame:
    """Deduplicate on all five incident columns, keeping the earliest loaded row.

    Ties are broken by lowest ID. ``copies_removed`` is the number of duplicates dropped.
    """
    groups = summarize(
        incidents,
        INCIDENT_FIELDS.names,
        first="min((created_at, id, updated_at))",
        copies_removed="count(*) - 1",
    )
    return groups.select("*", "first.*").select(*INCIDENTS.names, "copies_removed")


def overwrite_deduplicated(incidents: DataFrame, target: Table) -> DataFrame:
    """Overwrite ``target`` with the deduplicated ``incidents`` and return them.

    ``incidents`` may be read from the target itself. Duplicates are saved to
    ``<target>__removed_copies`` before the overwrite.
    """
    deduplicated = stage(deduplicate_incidents(incidents))
    quarantine(
        incidents.join(deduplicated, list(INCIDENT_KEY), "left_anti"),
        target,
        "removed_copies",
    )
    target.create(INCIDENTS, "year").replace(deduplicated.drop("copies_removed"))
    return deduplicated
