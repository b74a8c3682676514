"""Shared plan helpers for creating scratch tables and asserting expected validation failures."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from milepost.errors import MilepostError, ValidationError
from milepost.runtime import run_concurrently
from milepost.tables.table import Table
from milepost.tables.warehouse import Warehouse, YearlyTable

logger = logging.getLogger(__name__)


def create_scratch_incidents(incidents: DataFrame) -> YearlyTable:
    """Create a scratch table seeded with ``incidents``, with the initial year partitions open."""
    table = Warehouse.scratch(incidents.sparkSession).create().incidents
    table.append(incidents)
    return table


def create_scratch_speed_limits(speed_limits: DataFrame) -> Table:
    """Create a scratch table seeded with ``speed_limits``."""
    table = Warehouse.scratch(speed_limits.sparkSession).speed_limits
    table.append(speed_limits)
    return table


def create_scratch_warehouse(
    incidents: DataFrame, speed_limits: DataFrame
) -> Warehouse:
    """Create a scratch warehouse seeded with ``incidents`` and ``speed_limits``."""
    warehouse = Warehouse.scratch(incidents.sparkSession).create()
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.incidents.append(incidents),
        lambda: warehouse.speed_limits.append(speed_limits),
    )
    return warehouse


@contextmanager
def expect_refusal(offered: DataFrame) -> Iterator[None]:
    """Assert that the block raises ``ValidationError``, unless the ``offered`` batch is empty.

    The expected error is logged and suppressed.
    """
    try:
        yield
    except ValidationError as error:
        logger.info("Refused, as it should be: %s", error)
    else:
        if not offered.isEmpty():
            raise MilepostError("A load that should have been refused was accepted.")
