"""Portfolio holdings, valuation and returns per user."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    explode,
    flatten,
    greatest,
    isnull,
    last,
    lead,
    lit,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from bolsamart.functions.totals import sum_columns
from bolsamart.functions.trades import signed_quantity
from bolsamart.operators.days import (
    broadcast_daily,
    collect_days,
    build_day_sequence,
    get_latest_day,
    days_to_dataframe,
)
from bolsamart.operators.internal_rate import internal_rate
from bolsamart.operators.joins import as_of_join, salted_lookup, with_group_totals
from bolsamart.scratch import materialize
from bolsamart.sources.views import (
    POSITION_KEY,
    daily_prices,
    dated_trades,
    effective_trades,
    latest_fundamentals,
    latest_prices,
    ticker_window,
)


def price_trades(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Price each trade at the latest close on or before its date, and report that price's age."""
    priced_trades = as_of_join(
        dated_trades(trades), daily_prices(quotes), "ticker", get_latest_day(quotes)
    )
    return priced_trades.select(
        "line_id",
        *POSITION_KEY,
        signed_quantity().alias("quantidade"),
        col("as_of_day").alias("price_day"),
        "close",
        datediff("day", "as_of_day").alias("age_days"),
        (col("close") * col("quantidade")).alias("valor_total"),
    )


def _compute_position_quantities(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute each position's net `quantity`, excluding trades after the last quote day."""
    last_quote_day = get_latest_day(quotes)
    valid_trades = effective_trades(trades)
    trades_to_date = (
        valid_trades.where(col("day") <= last_quote_day)
        if last_quote_day
        else valid_trades
    )
    return trades_to_date.groupBy(*POSITION_KEY).agg(F.sum("change").alias("quantity"))


def value_open_positions(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return open positions on the last quote day, with their latest `close` and `market_value`."""
    prices = latest_prices(quotes).withColumnRenamed("day", "price_day")
    open_positions = _compute_position_quantities(trades, quotes).where("quantity != 0")
    priced_positions = salted_lookup(
        open_positions, prices, ["ticker"], salt_by=["usuario_id"], sized_like=trades
    )
    return priced_positions.withColumn("market_value", col("quantity") * col("close"))


def positions(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return `value_open_positions` with each long position's weight among the user's longs."""
    valued_positions = materialize(value_open_positions(trades, quotes))
    long_value = when(col("market_value") > 0, col("market_value"))
    with_totals = with_group_totals(
        valued_positions, ["usuario_id"], total=F.sum(long_value)
    )
    return with_totals.select(
        *valued_positions.columns, (long_value / col("total")).alias("weight")
    )


def compute_sector_income(
    trades: DataFrame, quotes: DataFrame, fundamentals: DataFrame
) -> DataFrame:
    """Aggregate each user's holdings by sector, with annual dividends at the latest yields."""
    yields = latest_fundamentals(fundamentals, "divyield").drop("day")
    assets = latest_prices(quotes, "sector").join(yields, "ticker", "left")
    holdings = _compute_position_quantities(trades, quotes).where("quantity > 0")
    market_value = col("quantity") * col("close")
    portfolio_value = F.sum("market_value").over(Window.partitionBy("usuario_id"))
    return (
        salted_lookup(
            holdings,
            assets,
            ["ticker"],
            "inner",
            salt_by=["usuario_id"],
            sized_like=trades,
        )
        .fillna({"sector": "unknown"})
        .groupBy("usuario_id", "sector")
        .agg(
            count("*").alias("holdings"),
            F.sum(market_value).alias("market_value"),
            F.sum(market_value * greatest("divyield", lit(0))).alias(
                "yearly_dividends"
            ),
        )
        .withColumn("share", col("market_value") / portfolio_value)
        .select(
            "usuario_id",
            "sector",
            "holdings",
            "market_value",
            "share",
            "yearly_dividends",
        )
    )


def _days_until_next(keys: Sequence[str], day_count: int) -> Column:
    """Count quote days from `day_no` to the key's next row, or to `day_count` for the last row."""
    next_day_no = lead("day_no", 1, day_count).over(
        Window.partitionBy(*keys).orderBy("day_no")
    )
    return next_day_no - col("day_no")


def _build_price_series(
    quotes: DataFrame, days: DataFrame, day_count: int
) -> DataFrame:
    """Build each ticker's `closes` array, forward-filled over quote days from `first_priced`."""
    sorted_segments = sort_array(collect_list(struct("day_no", "closes")))
    return (
        daily_prices(quotes)
        .join(broadcast_daily(days), "day")
        .withColumn(
            "closes", array_repeat("close", _days_until_next(["ticker"], day_count))
        )
        .groupBy("ticker")
        .agg(
            F.min("day_no").alias("first_priced"),
            flatten(sorted_segments["closes"]).alias("closes"),
        )
    )


def _build_holding_intervals(
    trades: DataFrame, days: DataFrame, day_count: int
) -> DataFrame:
    """Build the quote-day intervals [`start`, `stop`) with a constant positive `quantity` held."""
    # A trade takes effect on the first quote day on or after its date.
    dates_since_previous = sequence(coalesce(col("previous_day") + 1, "day"), "day")
    effective_day_lookup = days.select(
        explode(dates_since_previous).alias("day"), "day_no"
    )
    return (
        trades.join(broadcast_daily(effective_day_lookup), "day")
        .groupBy(*POSITION_KEY, "day_no")
        .agg(F.sum("change").alias("change"))
        .select(
            *POSITION_KEY,
            col("day_no").alias("start"),
            (col("day_no") + _days_until_next(POSITION_KEY, day_count)).alias("stop"),
            F.sum("change")
            .over(Window.partitionBy(*POSITION_KEY).orderBy("day_no"))
            .alias("quantity"),
        )
        .where("quantity > 0")
    )


def compute_daily_portfolio_values(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute each user's holding count and market value on every quote day.

    One row per position and day would be far larger than the input, so those rows are never joined
    or shuffled. Positions are stored as constant-quantity intervals, each with a slice of the
    ticker's prices. Intervals are co-located by user and exploded only in the aggregation stage.
    """
    quote_days = collect_days(quotes)
    days = build_day_sequence(days_to_dataframe(quotes.sparkSession, quote_days))
    first_day = lit(min(quote_days, default=None))
    valid_trades = effective_trades(trades).withColumn(
        "day", greatest("day", first_day)
    )
    intervals = _build_holding_intervals(valid_trades, days, len(quote_days))
    price_series = _build_price_series(quotes, days, len(quote_days))
    start = col("start")
    stop = col("stop")
    first_priced = col("first_priced")
    priced_intervals = salted_lookup(
        intervals,
        price_series,
        ["ticker"],
        salt_by=["usuario_id"],
        sized_like=valid_trades,
    )
    return (
        priced_intervals.where(stop > first_priced)
        .withColumn("start", greatest(start, first_priced))
        .withColumn("closes", F.slice("closes", start - first_priced + 1, stop - start))
        # Rebalance on a hash of the user ID, not the ID itself, so Spark can split a skewed user.
        .select(
            "usuario_id",
            "quantity",
            "start",
            "closes",
            F.hash("usuario_id").alias("owner"),
        )
        .hint("rebalance", "owner")
        .sortWithinPartitions("owner")
        .select("*", posexplode_outer("closes").alias("offset", "close"))
        .groupBy("usuario_id", (start + col("offset")).alias("day_no"))
        .agg(
            count("*").alias("holdings"),
            F.sum(col("quantity") * col("close")).alias("market_value"),
        )
        .join(broadcast_daily(days), "day_no")
        .select("usuario_id", "day", "holdings", "market_value")
    )


def _compute_cash_flows(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute `net` and `gross` cash flow per user and `age` in days, liquidating at age 0."""
    last_quote_day = get_latest_day(quotes)
    unbounded_window = ticker_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prices = daily_prices(quotes).withColumn(
        "final_close", last("close").over(unbounded_window)
    )
    age = datediff(lit(last_quote_day), "day")
    trades_to_date = effective_trades(trades).withColumn("age", age).where("age >= 0")
    is_liquidation = isnull("age")
    final_value = col("final_value")
    # Grouping sets aggregate by age and, for the final liquidation, by ticker in a single pass.
    return (
        as_of_join(trades_to_date, prices, "ticker", last_quote_day)
        .where("close IS NOT NULL")
        .groupingSets([["usuario_id", "age"], POSITION_KEY], *POSITION_KEY, "age")
        .agg(
            count("*").alias("trades"),
            F.sum(-col("change") * col("close")).alias("net"),
            F.sum(col("shares") * col("close")).alias("gross"),
            (F.sum("change") * F.max("final_close")).alias("final_value"),
        )
        .select(
            "usuario_id",
            zeroifnull("age").alias("age"),
            when(is_liquidation, 0).otherwise(col("trades")).alias("trades"),
            when(is_liquidation, final_value).otherwise(col("net")).alias("net"),
            when(is_liquidation, F.abs(final_value))
            .otherwise(col("gross"))
            .alias("gross"),
        )
        .groupBy("usuario_id", "age")
        .agg(*sum_columns("trades", "net", "gross"))
    )


def compute_money_weighted_returns(
    trades: DataFrame, quotes: DataFrame, rate_bound: float = 0.05
) -> DataFrame:
    """Compute each user's daily IRR, or null unless `-rate_bound` and `rate_bound` bracket a root.

    Cash flows are netted per day first, so the number of days bounds each user's collected array.
    """
    cash_flows = collect_list(struct("age", "net", "gross"))
    return (
        _compute_cash_flows(trades, quotes)
        .groupBy("usuario_id")
        .agg(F.sum("trades").alias("trades"), cash_flows.alias("flows"))
        .select(
            "usuario_id",
            "trades",
            internal_rate("flows", rate_bound).alias("daily_rate"),
        )
    )
