"""Plan discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from milepost.plans import (
    databases,
    files,
    objects,
    predictions,
    reports,
    roads,
    service,
    steps,
    storage,
    streams,
)

_MODULES = (
    service,
    objects,
    files,
    storage,
    databases,
    reports,
    roads,
    streams,
    predictions,
    steps,
)


def get_all_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the plan modules, keyed by name."""
    return {
        name: plan
        for module in _MODULES
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and name[0] != "_"
    }
