"""Registry of all built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from footfall.queries import (
    audience,
    audits,
    batch_jobs,
    dashboards,
    live_jobs,
    live_metrics,
    parsing,
    reports,
    traffic,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        batch_jobs,
        parsing,
        reports,
        live_jobs,
        live_metrics,
        dashboards,
        traffic,
        audience,
        audits,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
