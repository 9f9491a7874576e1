"""Helpers for daily DataFrames. Bounded by the calendar, they are safe to collect or broadcast."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    datediff,
    explode,
    from_json,
    get,
    lit,
    posexplode,
    sort_array,
)


def broadcast_daily(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a DataFrame that has only a few rows per day at any data volume."""
    return broadcast(df)


def get_distinct_days(*dfs: DataFrame) -> DataFrame:
    """Return the distinct `day` values across the given DataFrames."""
    return reduce(DataFrame.union, (df.select("day") for df in dfs)).distinct()


def collect_days(*dfs: DataFrame) -> list[date]:
    """Collect the distinct days across the given DataFrames into a sorted list."""
    return sorted(row.day for row in get_distinct_days(*dfs).collect())


def get_latest_day(df: DataFrame) -> date | None:
    """Return the latest `day`, or None if the DataFrame is empty."""
    return df.agg(F.max("day")).collect()[0][0]


def days_to_dataframe(spark: SparkSession, days: Iterable[date]) -> DataFrame:
    """Create a DataFrame with a single `day` column from the given dates."""
    days_array = from_json(
        lit(json.dumps([day.isoformat() for day in days])), "array<date>"
    )
    return spark.range(1, numPartitions=1).select(explode(days_array).alias("day"))


def lookup_by_day(values_by_day: Mapping[date, int]) -> Column:
    """Return a column that maps each row's `day` to its value, or null if it has none."""
    first_day = min(values_by_day)
    values = [
        values_by_day.get(first_day + timedelta(i))
        for i in range((max(values_by_day) - first_day).days + 1)
    ]
    values_array = from_json(lit(json.dumps(values)), "array<bigint>")
    return get(values_array, datediff("day", lit(first_day)))


def aggregate_sorted_days(days: DataFrame) -> DataFrame:
    """Aggregate the distinct `day` values into a single row with a sorted `days` array."""
    return days.agg(sort_array(collect_set("day")).alias("days"))


def build_day_sequence(days: DataFrame) -> DataFrame:
    """Return each distinct `day` with its zero-based `day_no`, `previous_day` and `next_day`."""
    numbered = aggregate_sorted_days(days).select(
        "days", posexplode("days").alias("day_no", "day")
    )
    return numbered.select(
        "day",
        "day_no",
        get("days", col("day_no") - 1).alias("previous_day"),
        get("days", col("day_no") + 1).alias("next_day"),
    )
