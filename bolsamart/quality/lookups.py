"""Check fact table joins for duplicate and unmatched join keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    when,
    zeroifnull,
)

from bolsamart.functions.logic import any_of
from bolsamart.operators.days import get_distinct_days
from bolsamart.operators.joins import never_broadcast
from bolsamart.sources.views import (
    TICKER_DAY_KEY,
    dated_trades,
    join_daily,
    trades_per_day,
)
from bolsamart.warehouse.calendar import build_calendar
from bolsamart.warehouse.snapshots import repeated_snapshots


def measure_join_fanout(
    fundamentals: DataFrame, quotes: DataFrame, trades: DataFrame
) -> DataFrame:
    """Return `repeated_snapshots` with counts of the extra fact rows a naive join would produce."""
    fundamentals_count = col("fundamentals_rows")
    joined_count = fundamentals_count * greatest("quote_rows", lit(1))
    return (
        join_daily(
            repeated_snapshots(fundamentals, quotes), trades_per_day(trades), "left"
        )
        .fillna({"trades": 0})
        .withColumn("surplus_indicator_rows", joined_count - fundamentals_count)
        .withColumn(
            "surplus_trade_rows", col("trades") * greatest(joined_count - 1, lit(0))
        )
    )


def check_lookup(
    name: str, df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return a one-row summary counting rows whose join keys are null or missing from `lookup_df`.

    Both sides are reduced to distinct keys before the join to avoid skew.
    """
    key_counts = df.groupBy(*join_keys).agg(count("*").alias("uses"))
    lookup_keys = lookup_df.select(*join_keys).distinct().withColumn("found", lit(True))
    has_null_key = any_of(map(isnull, join_keys))
    is_unmatched = isnull("found") & ~has_null_key
    return key_counts.join(
        never_broadcast(lookup_keys), list(join_keys), "left"
    ).select(
        lit(name).alias("check_name"),
        zeroifnull(F.sum("uses")).alias("checked"),
        zeroifnull(F.sum(when(has_null_key, col("uses")))).alias("null_keys"),
        zeroifnull(F.sum(when(is_unmatched, col("uses")))).alias("unmatched"),
        count_if(is_unmatched).alias("unmatched_keys"),
    )


def count_failed_lookups(
    trades: DataFrame, users: DataFrame, fundamentals: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Run `check_lookup` on the five lookups that can silently leave nulls in the fact tables."""
    calendar = build_calendar(
        get_distinct_days(fundamentals, quotes)
    ).withColumnRenamed("data", "day")
    trades = dated_trades(trades)
    users = users.withColumnRenamed("id", "usuario_id")
    checks = [
        check_lookup("trade_user", trades, users, ["usuario_id"]),
        check_lookup("trade_date", trades, calendar, ["day"]),
        check_lookup("trade_asset", trades, quotes, ["ticker"]),
        check_lookup("trade_indicator", trades, fundamentals, TICKER_DAY_KEY),
        check_lookup("fundamentals_quote", fundamentals, quotes, TICKER_DAY_KEY),
    ]
    return reduce(DataFrame.union, checks)
