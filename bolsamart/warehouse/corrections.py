"""A last-write-wins quote history in which same-day reruns correct earlier rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bolsamart.operators.conform import conform_to_schema
from bolsamart.operators.pick import last_per_key
from bolsamart.schemas import DAILY_QUOTE_SCHEMA
from bolsamart.sources.views import TICKER_DAY_KEY
from bolsamart.storage.table import Table
from bolsamart.warehouse.facts import ARRIVAL_ORDER
from bolsamart.warehouse.layout import Warehouse


def corrected_quotes_table(warehouse: Warehouse) -> Table:
    """Return the corrected quotes table, with one row per ticker and day, partitioned by day."""
    return Table(
        warehouse.spark,
        f"{warehouse.root}/silver/corrected_quotes",
        DAILY_QUOTE_SCHEMA,
        "day",
    )


def upsert_corrections(table: Table, quotes_df: DataFrame) -> None:
    """Upsert whole rows from bronze quotes, rewriting only the affected day partitions."""
    updates_df = conform_to_schema(
        quotes_df.where("ticker IS NOT NULL"), DAILY_QUOTE_SCHEMA
    )

    def apply_corrections(existing_df: DataFrame) -> DataFrame:
        return last_per_key(
            existing_df.union(updates_df), TICKER_DAY_KEY, ARRIVAL_ORDER
        ).hint("rebalance", "day")

    table.revise(updates_df, apply_corrections)
