"""Job registry. A job is a public function whose first parameters are ``spark, source``."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from quayflow.plans.incremental import (
    corrections,
    high_water,
    history,
    landed,
    live_kpis,
    merges,
)
from quayflow.plans.insights import customers, lanes, tracking
from quayflow.plans.layers import bronze, gold, refresh, silver
from quayflow.plans.models import bookings, forecast, segments
from quayflow.plans.quality import checks, consistency, reconciliation, rejects, volumes
from quayflow.plans.warehouse import branch_loads, exchange, monitoring, stage_folders
from quayflow.streaming import events, landing, shipments

Job = Callable[..., DataFrame]

JOB_GROUPS = {
    "Layers": (refresh, bronze, silver, gold),
    "Incremental loads": (merges, landed, high_water, live_kpis, corrections, history),
    "Data quality": (checks, volumes, consistency, rejects, reconciliation),
    "Warehouse": (exchange, stage_folders, branch_loads, monitoring),
    "Streams": (shipments, events, landing),
    "Reports": (lanes, tracking, customers),
    "Models": (bookings, segments, forecast),
}


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in ``modules``, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "source"]
    }


def get_all_jobs() -> dict[str, Job]:
    """Return the jobs from all groups, keyed by name."""
    return discover_jobs(
        *[module for modules in JOB_GROUPS.values() for module in modules]
    )


def summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
