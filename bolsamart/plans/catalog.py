"""Registry of all jobs in this package, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from bolsamart.plans import (
    activity,
    extract,
    gold,
    market,
    models,
    portfolios,
    quality,
    runs,
    screening,
    silver,
    steps,
    streams,
)

Job = Callable[[SparkSession, str], DataFrame]

_WAREHOUSE_MODULES = (extract, silver, gold, runs, steps, streams)
_REPORT_MODULES = (quality, screening, market, portfolios, activity, models)

JOBS: dict[str, Job] = {
    name: job
    for module in (*_WAREHOUSE_MODULES, *_REPORT_MODULES)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
