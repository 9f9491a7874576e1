"""Incremental market data loads, whose cost scales with the amount of new data.

The two steps are idempotent and share only the warehouse, so they can run independently.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from bolsamart.session import run_concurrently
from bolsamart.warehouse import bronze, gold, silver
from bolsamart.warehouse.calendar import extend_date_dimension
from bolsamart.warehouse.layout import SNAPSHOT_SOURCES, Warehouse


def extract_fetches(
    warehouse: Warehouse, pages: DataFrame, payloads: DataFrame
) -> None:
    """For each feed, overwrite only the daily bronze partitions that have new fetches."""
    run_concurrently(
        warehouse.spark,
        lambda: bronze.land_pages(warehouse, pages),
        lambda: bronze.land_payloads(warehouse, payloads),
    )


def transform_fetches(warehouse: Warehouse) -> None:
    """Append newly extracted days to silver, then refresh the date tables and the indicator fact."""
    load_tasks = (
        partial(silver.load_arrivals, warehouse, source) for source in SNAPSHOT_SOURCES
    )
    run_concurrently(warehouse.spark, *load_tasks)
    silver.load_calendar(warehouse)
    run_concurrently(
        warehouse.spark,
        lambda: extend_date_dimension(
            warehouse.gold("dim_tempo"), warehouse.silver("tempo").read()
        ),
        lambda: gold.refresh_indicators(warehouse),
    )
