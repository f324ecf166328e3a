"""Plan registry used by the CLI to look up plans by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoptally.plans import (
    behaviour,
    csv_files,
    deliveries,
    estimates,
    job_runs,
    models,
    quality,
    rollups,
    run_files,
    run_ledger,
    streams,
)

Plan = Callable[[SparkSession, str], DataFrame]

_PLAN_MODULES = (
    job_runs,
    run_files,
    run_ledger,
    rollups,
    csv_files,
    quality,
    deliveries,
    behaviour,
    streams,
    estimates,
    models,
)


def discover_plans() -> dict[str, Plan]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: member
        for module in _PLAN_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
