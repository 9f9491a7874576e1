"""Aggregate expressions that preserve column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_columns(*names: str) -> list[Column]:
    """Sum each column, keeping its name so that the results can be re-aggregated."""
    return [F.sum(name).alias(name) for name in names]
