"""Trading activity across all users: trade flows, popular tickers and buyer similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    desc,
    grouping_id,
    month,
    trim,
    trunc,
    upper,
    year,
)

from bolsamart.functions.totals import sum_columns
from bolsamart.operators.cooccurrence import find_top_partners
from bolsamart.operators.pick import top_per_key
from bolsamart.operators.similarity import find_similar_sets
from bolsamart.scratch import materialize
from bolsamart.sources.views import (
    POSITION_KEY,
    TICKER_DAY_KEY,
    daily_indicators,
    effective_trades,
    join_daily,
)


def rollup_trade_flows(
    trades: DataFrame, fundamentals: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Roll up purchases and sales, valued at same-day prices, by year, month and asset type.

    Trades are pre-aggregated per ticker and day before the price join, and per user before the
    rollup expands them to each level. This avoids skew from hot tickers or users.
    """
    rollup_cols = ["ano", "mes", "tipo_ativo"]
    side_cols = ["bought", "sold"]
    valid_trades = effective_trades(
        trades.fillna({"tipo_ativo": "unknown"}), "tipo_ativo"
    )
    period_cols = {"ano": year("day"), "mes": month("day")}
    trade_count = count("*")
    user_counts = (
        valid_trades.withColumns(period_cols)
        .groupBy(*rollup_cols, "usuario_id")
        .agg(trade_count.alias("trades"))
    )
    daily_totals = valid_trades.groupBy(*TICKER_DAY_KEY, "tipo_ativo").agg(
        trade_count.alias("priced"), *sum_columns(*side_cols)
    )
    traded_values = (
        join_daily(
            daily_totals, daily_indicators(fundamentals, quotes).where("cotacao > 0")
        )
        .withColumns(
            period_cols | {side: col(side) * col("cotacao") for side in side_cols}
        )
        .groupBy(*rollup_cols)
        .agg(*sum_columns("priced", *side_cols))
    )
    return (
        user_counts.unionByName(traded_values, allowMissingColumns=True)
        .rollup(*rollup_cols)
        .agg(
            (len(rollup_cols) - bit_count(grouping_id())).alias("level"),
            count_distinct("usuario_id").alias("users"),
            *sum_columns("trades", "priced", *side_cols),
        )
        .fillna(0)
        .fillna("*")
        .select("level", *rollup_cols, "trades", "priced", "users", *side_cols)
    )


def get_top_traded_tickers(trades: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's top tickers by distinct traders, with their net traded quantity.

    Tickers are trimmed and uppercased before grouping.
    """
    monthly_totals = (
        effective_trades(trades)
        .withColumns({"month": trunc("day", "month"), "ticker": upper(trim("ticker"))})
        .where("ticker != ''")
        .groupBy("month", "ticker")
        .agg(
            count_distinct("usuario_id").alias("users"),
            count("*").alias("trades"),
            F.sum("change").alias("net_quantity"),
        )
    )
    top_tickers = top_per_key(
        monthly_totals, ["month"], [desc("users"), desc("trades"), "ticker"], top_n
    )
    return top_tickers.select(
        "month", "place", "ticker", "users", "trades", "net_quantity"
    )


def find_co_held_tickers(
    trades: DataFrame, top_n: int = 5, min_common_holders: int = 3
) -> DataFrame:
    """Find the tickers most often held together with each ticker, and the lift of each pair."""
    quantities = (
        effective_trades(trades)
        .groupBy(*POSITION_KEY)
        .agg(F.sum("change").alias("quantity"))
    )
    holdings = materialize(quantities.where("quantity > 0").select(*POSITION_KEY))
    top_pairs = find_top_partners(
        holdings.toDF("basket", "item"), top_n, min_common_holders
    )
    return top_pairs.withColumnsRenamed({"item": "ticker", "other": "other_ticker"})


def find_similar_buyers(
    trades: DataFrame, min_similarity_pct: int = 80, min_tickers: int = 5
) -> DataFrame:
    """Find user pairs whose purchased tickers meet the Jaccard similarity threshold."""
    purchased_tickers = materialize(
        effective_trades(trades).where("NOT is_sale").select(*POSITION_KEY).distinct()
    )
    pairs = find_similar_sets(
        purchased_tickers.toDF("owner", "item"), min_similarity_pct, min_tickers
    )
    return pairs.withColumnsRenamed({"owner_a": "user_a", "owner_b": "user_b"})
