"""Data quality checks for bronze values that would fail a strictly typed load."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from bolsamart.functions.logic import any_of
from bolsamart.functions.parsing import is_readable_percent
from bolsamart.schemas import PERCENT_METRICS

INT_RANGE = (-(2**31), 2**31 - 1)


def _violation_conditions(source: str) -> Mapping[str, Column]:
    if source == "quotes":
        return {"volume": ~col("volume").between(*INT_RANGE)}
    return {name: ~is_readable_percent(name) for name in PERCENT_METRICS}


def find_invalid_cells(snapshots_df: DataFrame, source: str) -> DataFrame:
    """Return one row per unparseable 'fundamentals' percentage or 'quotes' volume outside int32."""
    violations = _violation_conditions(source)
    value_cols = [
        when(violations[name], col(name).cast("string")).alias(name)
        for name in violations
    ]
    return (
        snapshots_df.where(any_of(violations.values()))
        .unpivot(["line_id", "day", "ticker"], value_cols, "column_name", "raw_value")
        .where("raw_value IS NOT NULL")
        .withColumn("source", lit(source))
        .select("source", "line_id", "column_name", "day", "ticker", "raw_value")
    )
