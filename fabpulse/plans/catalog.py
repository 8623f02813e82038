"""All ready-made jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fabpulse.plans import (
    alerts,
    application,
    curated,
    devices,
    ingestion,
    kpis,
    models,
    quality,
    temperature,
    topics,
)

_JOB_MODULES = (
    application,
    ingestion,
    alerts,
    kpis,
    curated,
    quality,
    topics,
    devices,
    temperature,
    models,
)


@dataclass(frozen=True)
class Job:
    """A job, and the DuckDB statement of its result if there is one."""

    area: str
    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def description(self) -> str:
        """What the job is for, by which rules it works, and what it returns."""
        return inspect.getdoc(self.run)

    @property
    def purpose(self) -> str:
        """What the job is for, in one line."""
        return self.description.splitlines()[0]


def discover_jobs() -> dict[str, Job]:
    """Every public function that an area's module defines."""
    found = {}
    for module in _JOB_MODULES:
        area = module.__name__.rpartition(".")[2]
        for name, value in vars(module).items():
            is_own = inspect.isfunction(value) and value.__module__ == module.__name__
            if is_own and not name.startswith("_"):
                found[name] = Job(
                    area, value, getattr(module, f"{name.upper()}_SQL", None)
                )
    return found
