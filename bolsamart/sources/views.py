"""Cleaned views over the bronze tables, used as inputs to reports.

Snapshot views are deduplicated to one row per ticker and day. A per-ticker window partition is
therefore bounded by the number of days, regardless of duplicates in the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import coalesce, col, count, desc, greatest, lit

from bolsamart.functions.logic import is_true
from bolsamart.functions.parsing import percent_fraction
from bolsamart.functions.screen import Screen, passes_screen
from bolsamart.functions.trades import is_sale, signed_quantity
from bolsamart.operators.joins import never_broadcast
from bolsamart.operators.pick import first_per_key, last_per_key, top_per_key
from bolsamart.schemas import SILVER_TO_BRONZE_NAMES, PERCENT_METRICS

TICKER_DAY_KEY = ["ticker", "day"]
POSITION_KEY = ["usuario_id", "ticker"]


def ticker_window() -> WindowSpec:
    """Return a window for daily views, partitioned by ticker and ordered by day."""
    return Window.partitionBy("ticker").orderBy("day")


def metric(name: str) -> Column:
    """Select a fundamentals metric by its bronze or silver name, as a double aliased to `name`."""
    bronze_name = SILVER_TO_BRONZE_NAMES.get(name, name)
    return (
        percent_fraction(bronze_name)
        if bronze_name in PERCENT_METRICS
        else col(bronze_name)
    ).alias(name)


def _deduplicate_snapshots(
    snapshots: DataFrame, *value_cols: Column | str
) -> DataFrame:
    valid_df = snapshots.where("ticker IS NOT NULL").select(
        *TICKER_DAY_KEY, "line_id", *value_cols
    )
    return first_per_key(valid_df, TICKER_DAY_KEY, ["line_id"]).drop("line_id")


def daily_quotes(quotes: DataFrame, *value_cols: str) -> DataFrame:
    """Return the given columns from the first ingested quote per ticker and day."""
    return _deduplicate_snapshots(quotes, *value_cols)


def daily_fundamentals(fundamentals: DataFrame, *metrics: str) -> DataFrame:
    """Return `metrics` as doubles from the first ingested fundamentals row per ticker and day."""
    return _deduplicate_snapshots(fundamentals, *map(metric, metrics))


def daily_prices(quotes: DataFrame, *value_cols: str) -> DataFrame:
    """Return daily quotes with a positive `close`. Days with an invalid first quote are dropped."""
    return daily_quotes(quotes, "close", *value_cols).where("close > 0")


def latest_prices(quotes: DataFrame, *value_cols: str) -> DataFrame:
    """Return the latest `daily_prices` row for each ticker."""
    return last_per_key(daily_prices(quotes, *value_cols), ["ticker"], ["day"])


def _get_latest_rows(snapshots: DataFrame) -> DataFrame:
    valid_df = snapshots.where("ticker IS NOT NULL")
    return top_per_key(valid_df, ["ticker"], [desc("day"), "line_id"], 1)


def latest_fundamentals(fundamentals: DataFrame, *metrics: str) -> DataFrame:
    """Return the latest `daily_fundamentals` row for each ticker."""
    return _get_latest_rows(fundamentals).select(*TICKER_DAY_KEY, *map(metric, metrics))


def latest_attribute(quotes: DataFrame, attribute: str) -> DataFrame:
    """Return each ticker's latest non-null value of a quote attribute, such as its sector."""
    return _get_latest_rows(quotes.dropna(subset=attribute)).select("ticker", attribute)


def join_daily(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join two aggregates on ticker and day.

    The join key is not skewed, and daily views need no additional shuffle.
    """
    return left.join(never_broadcast(right), TICKER_DAY_KEY, how)


def daily_indicators(
    fundamentals: DataFrame, quotes: DataFrame, *metrics: str
) -> DataFrame:
    """Return daily `cotacao` (falling back to `close`), the given `metrics` and `market_cap`."""
    metrics_df = daily_fundamentals(fundamentals, *dict.fromkeys(["cotacao", *metrics]))
    joined_df = join_daily(
        metrics_df, daily_quotes(quotes, "close", "market_cap"), "left"
    )
    return joined_df.withColumn("cotacao", coalesce("cotacao", "close")).drop("close")


def daily_screen(
    fundamentals: DataFrame, quotes: DataFrame, screen: Screen, *metrics: str
) -> DataFrame:
    """Return the daily indicators used by `screen`, any extra `metrics`, and a `passes` flag."""
    indicators = daily_indicators(
        fundamentals, quotes, *(rule.metric for rule in screen), *metrics
    )
    return indicators.withColumn("passes", is_true(passes_screen(screen)))


def dated_trades(trades: DataFrame) -> DataFrame:
    """Return all trades with `day` set to the trade date instead of the ingestion date."""
    return trades.drop("day").withColumnRenamed("data_movimentacao", "day")


def trades_per_day(trades: DataFrame) -> DataFrame:
    """Count `trades` per `ticker` and trade `day`."""
    return dated_trades(trades).groupBy(*TICKER_DAY_KEY).agg(count("*").alias("trades"))


def effective_trades(trades: DataFrame, *extra_cols: str) -> DataFrame:
    """Return trades that change a position: those with a ticker, a date and a positive quantity.

    `day` is the trade date, `shares` is the quantity, and `change` is the signed quantity (negative
    for a sale). The quantity also appears in either `bought` or `sold`, with 0 in the other.
    """
    change = signed_quantity()
    return (
        dated_trades(trades)
        .where("ticker IS NOT NULL AND day IS NOT NULL AND quantidade > 0")
        .select(
            "line_id",
            *POSITION_KEY,
            "day",
            is_sale().alias("is_sale"),
            col("quantidade").cast("bigint").alias("shares"),
            change.alias("change"),
            greatest(change, lit(0)).alias("bought"),
            greatest(-change, lit(0)).alias("sold"),
            *extra_cols,
        )
    )
