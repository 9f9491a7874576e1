"""Change data capture for ledger edits that would be lost when a new sheet overwrites the old."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from bolsamart.functions.logic import is_true
from bolsamart.operators.joins import lookup, salted_lookup
from bolsamart.schemas import TRADE_FIELDS, columns
from bolsamart.scratch import materialize
from bolsamart.sources.sheets import parse_sheet_lines, cast_trade_fields
from bolsamart.storage.table import Table
from bolsamart.warehouse.layout import Warehouse

ENTRY_KEY = ["usuario_id", *columns(TRADE_FIELDS)]
_CHANGE_FIELDS = "old_lines bigint, new_lines bigint, action string, backdated boolean"


def diff_ledgers(trades_df: DataFrame, sheets_df: DataFrame) -> DataFrame:
    """Return the entries whose row count differs between a user's new sheet and `trades_df`.

    The comparison is null-safe and ignores row order, so an edited row is one removal and one
    addition. An entry is `backdated` if it is dated before the old ledger was last landed.
    """
    updated_users_df = materialize(sheets_df.select("usuario_id"))
    old_df = salted_lookup(
        trades_df, updated_users_df, ["usuario_id"], "left_semi", salt_by=["line_id"]
    )
    old_df = materialize(old_df.select(*ENTRY_KEY, "day"))
    new_df = cast_trade_fields(parse_sheet_lines(sheets_df)).select(
        *ENTRY_KEY, lit(None)
    )
    old_count = col("old_lines")
    new_count = col("new_lines")
    changes_df = (
        old_df.union(new_df)
        .groupBy(*ENTRY_KEY)
        .agg(
            count("day").alias("old_lines"), count_if(isnull("day")).alias("new_lines")
        )
        .where(old_count != new_count)
    )
    load_dates_df = old_df.groupBy("usuario_id").agg(F.max("day").alias("landed_on"))
    return lookup(changes_df, load_dates_df, ["usuario_id"]).select(
        *changes_df.columns,
        when(new_count > old_count, "added").otherwise("removed").alias("action"),
        is_true(col("data_movimentacao") < col("landed_on")).alias("backdated"),
    )


def change_log_table(warehouse: Warehouse) -> Table:
    """Return the ledger change log table, partitioned by `run_date`."""
    schema = f"usuario_id bigint, {TRADE_FIELDS}, {_CHANGE_FIELDS}, run_date date"
    return Table(
        warehouse.spark, f"{warehouse.root}/silver/ledger_changes", schema, "run_date"
    )


def log_changes(
    warehouse: Warehouse, changes_df: DataFrame, run_date: date
) -> DataFrame:
    """Overwrite the `run_date` partition so reruns are idempotent, and return its changes."""
    change_log = change_log_table(warehouse)
    change_log.replace_partitions(
        [run_date], changes_df.withColumn("run_date", lit(run_date))
    )
    return change_log.read_partitions([run_date]).drop("run_date")
