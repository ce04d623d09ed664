"""Registry of the jobs in :mod:`tickloom.plans`, used by the CLI and the tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tickloom.plans import (
    candle_log,
    candles,
    dashboard,
    delivery,
    feed,
    fitted,
    health,
    maintenance,
    prices,
    streams,
    trades,
)

JOB_MODULES = (
    feed,
    streams,
    candles,
    candle_log,
    maintenance,
    dashboard,
    health,
    delivery,
    trades,
    prices,
    fitted,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in JOB_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getmodule(member) is module
    and name[0] != "_"
}


def get_job_description(name: str) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(JOBS[name]).splitlines()[0]


def writes_output(name: str) -> bool:
    """Return whether the job takes an ``output`` directory parameter."""
    return "output" in inspect.signature(JOBS[name]).parameters


def get_equivalent_sql(name: str) -> str | None:
    """Return the job's equivalent DuckDB query, or None if it has none."""
    return getattr(inspect.getmodule(JOBS[name]), f"{name.upper()}_SQL", None)
