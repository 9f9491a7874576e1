"""Detect likely data entry errors in the manually maintained trade sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lower, trim, when

from bolsamart.operators.running import OrderedGroups, min_of, row_count
from bolsamart.sources.views import POSITION_KEY, effective_trades


def find_duplicate_entries(trades: DataFrame) -> DataFrame:
    """Find duplicates of a user's earlier trades, ignoring case and surrounding spaces."""
    text_columns = ["ticker", "tipo_negociacao"]
    normalized_trades = trades.withColumns(
        {name: lower(trim(name)) for name in text_columns}
    )
    dedup_keys = ["usuario_id", "data_movimentacao", "quantidade", *text_columns]
    ranked = OrderedGroups.of(normalized_trades, dedup_keys, ["line_id"]).so_far(
        original_line_id=min_of("line_id"), copy_no=row_count()
    )
    duplicates = ranked.rows.where("copy_no > 1")
    return duplicates.select("line_id", "usuario_id", "original_line_id", "copy_no")


def find_oversold_positions(trades: DataFrame) -> DataFrame:
    """Find positions with a negative end-of-day balance on any trade date."""
    is_negative = col("balance") < 0
    # Pre-aggregate by day so that each position's window has at most one row per date.
    return (
        effective_trades(trades)
        .groupBy(*POSITION_KEY, "day")
        .agg(F.sum("change").alias("change"))
        .withColumn(
            "balance",
            F.sum("change").over(Window.partitionBy(*POSITION_KEY).orderBy("day")),
        )
        .groupBy(*POSITION_KEY)
        .agg(
            F.min(when(is_negative, col("day"))).alias("first_date"),
            count_if(is_negative).alias("negative_dates"),
            F.min("balance").alias("lowest_balance"),
            F.sum("change").alias("final_balance"),
        )
        .where("negative_dates > 0")
    )
