"""Look up plans and their SQL equivalents by name."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from dustvane.plans import (
    air_quality,
    correlation,
    history,
    ingest,
    main_job,
    models,
    runs,
    sensor_health,
    stages,
    streams,
)

Plan = Callable[[SparkSession, str], DataFrame]

PLAN_MODULES = (
    main_job,
    ingest,
    stages,
    runs,
    history,
    streams,
    correlation,
    air_quality,
    sensor_health,
    models,
)

_SQL = resources.files(__package__) / "sql"
_SHARED_STEPS = "_shared_steps"


def all_plans() -> dict[str, Plan]:
    """Return all public functions defined in the plan modules, keyed by name."""
    return {
        name: plan
        for module in PLAN_MODULES
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and name[0] != "_"
    }


def has_sql(name: str) -> bool:
    """Return whether the named plan has a SQL equivalent."""
    return (_SQL / f"{name}.sql").is_file()


def plan_sql(name: str) -> str:
    """Return the plan's equivalent DuckDB query, which reads views named after the tables."""
    shared_steps, query = (
        (_SQL / f"{stem}.sql").read_text("utf-8") for stem in (_SHARED_STEPS, name)
    )
    return f"{shared_steps}\nSELECT * FROM (\n{query})"
