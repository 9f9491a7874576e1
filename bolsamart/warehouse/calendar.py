"""The silver calendar and the gold date dimension.

The calendar has one row per day regardless of data volume, so it is small enough to aggregate
into a single array here and to broadcast in fact table joins.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_union,
    ceil,
    col,
    collect_set,
    dayofmonth,
    get,
    least,
    lit,
    month,
    posexplode,
    quarter,
    sequence,
    sort_array,
    weekofyear,
    year,
)

from bolsamart.operators.days import get_latest_day, aggregate_sorted_days
from bolsamart.storage.table import Table

CALENDAR_START = date(2010, 1, 1)


def _explode_dates_with_ids(
    single_row_df: DataFrame, dates: Column | str, after: int = 0
) -> DataFrame:
    exploded_df = single_row_df.select(posexplode(dates).alias("position", "data"))
    return exploded_df.select(
        (col("position").cast("bigint") + after + 1).alias("id"), "data"
    )


def build_calendar(run_days_df: DataFrame, start: date = CALENDAR_START) -> DataFrame:
    """Return every date from `start` through the first run `day`, then only the later run days."""
    first_run_day = get("days", 0)
    initial_dates = sequence(least(lit(start), first_run_day), first_run_day)
    return _explode_dates_with_ids(
        aggregate_sorted_days(run_days_df), array_union(initial_dates, "days")
    )


def extend_calendar(
    table: Table, run_days_df: DataFrame, start: date = CALENDAR_START
) -> None:
    """Create the calendar or, if it exists, append the run days after its latest date."""
    manifest = table.receipt()
    if not manifest.folders:
        table.append(build_calendar(run_days_df, start))
        return
    new_days_df = run_days_df.where(
        col("day") > get_latest_day(table.read().withColumnRenamed("data", "day"))
    )
    table.append(
        _explode_dates_with_ids(
            aggregate_sorted_days(new_days_df), "days", after=manifest.max_id
        )
    )


def fill_gaps(table: Table) -> None:
    """Backfill the dates that had no run. Existing dates keep their ids."""
    date_range = sequence(F.min("data"), F.max("data"))
    gaps_df = table.read().agg(
        array_except(date_range, collect_set("data")).alias("missing")
    )
    table.append(
        _explode_dates_with_ids(
            gaps_df, sort_array("missing"), after=table.receipt().max_id
        )
    )


def with_date_attributes(calendar_df: DataFrame) -> DataFrame:
    """Add year, month, day, ISO week, quarter, semester and date string columns."""
    return calendar_df.withColumns(
        {
            "ano": year("data"),
            "mes": month("data"),
            "dia": dayofmonth("data"),
            "semana": weekofyear("data"),
            "trimestre": quarter("data"),
            "semestre": ceil(month("data") / 6),
            "data_str": col("data").cast("string"),
        }
    )


def extend_date_dimension(table: Table, calendar_df: DataFrame) -> None:
    """Create the date dimension or, if it exists, append the calendar rows with new ids."""
    table.append(
        with_date_attributes(
            calendar_df.join(table.read().select("id"), "id", "left_anti")
        )
    )
