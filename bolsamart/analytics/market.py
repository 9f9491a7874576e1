"""Price series, sector benchmarks, ticker correlations and issuer grouping."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    desc,
    lag,
    lit,
    log,
    lower,
    max_by,
    min_by,
    nullif,
    product,
    row_number,
    stddev,
    stddev_pop,
    trim,
    trunc,
    try_divide,
    weekofyear,
    when,
)

from bolsamart.operators.components import find_component_roots
from bolsamart.operators.days import (
    broadcast_daily,
    build_day_sequence,
    get_distinct_days,
)
from bolsamart.operators.joins import with_group_totals
from bolsamart.operators.running import OrderedGroups, max_of, min_of, row_count
from bolsamart.scratch import materialize
from bolsamart.sources.views import (
    TICKER_DAY_KEY,
    daily_fundamentals,
    daily_prices,
    daily_quotes,
    join_daily,
    ticker_window,
)


def compute_rolling_stats(quotes: DataFrame, window_size: int = 20) -> DataFrame:
    """Compute each close's growth, moving average, volatility and ratio to the running peak."""
    rolling_window = ticker_window().rowsBetween(1 - window_size, Window.currentRow)
    close = col("close")
    price_count = col("prices")
    return (
        daily_prices(quotes)
        .withColumn("growth", close / lag(close).over(ticker_window()))
        .withColumn("prices", row_number().over(ticker_window()))
        .withColumn("move", log("growth"))
        .select(
            *TICKER_DAY_KEY,
            close,
            "growth",
            when(price_count >= window_size, avg(close).over(rolling_window)).alias(
                f"mean_{window_size}"
            ),
            when(price_count > window_size, stddev("move").over(rolling_window)).alias(
                f"volatility_{window_size}"
            ),
            (close / F.max(close).over(ticker_window())).alias("of_peak"),
        )
    )


def build_weekly_bars(quotes: DataFrame) -> DataFrame:
    """Build Monday-to-Sunday bars per ticker: first, last, high and low close, and total volume."""
    week_cols = [
        trunc("day", "week").alias("week_start"),
        weekofyear("day").alias("semana"),
    ]
    return (
        daily_prices(quotes, "volume")
        .groupBy("ticker", *week_cols)
        .agg(
            min_by("close", "day").alias("first_close"),
            max_by("close", "day").alias("last_close"),
            F.max("close").alias("high"),
            F.min("close").alias("low"),
            count("*").alias("days"),
            F.sum("volume").alias("volume"),
        )
    )


def _compute_daily_growth(
    prices: DataFrame, quotes: DataFrame, *lag_cols: str
) -> DataFrame:
    """Compute `growth` between consecutive quote days, taking `lag_cols` from the earlier day."""
    lagged = prices.select(
        *TICKER_DAY_KEY,
        lag("day").over(ticker_window()).alias("previous_day"),
        (col("close") / lag("close").over(ticker_window())).alias("growth"),
        *(lag(name).over(ticker_window()).alias(name) for name in lag_cols),
    )
    adjacent_days = broadcast_daily(build_day_sequence(get_distinct_days(quotes)))
    return lagged.join(adjacent_days, ["day", "previous_day"], "left_semi")


def compute_sector_index(quotes: DataFrame) -> DataFrame:
    """Compute a chain-linked, market-cap-weighted index per sector, with base 100.

    A price that halves or doubles in a day is treated as a split or a bad close and excluded.
    """
    weighting_cols = ["sector", "market_cap"]
    weighted_growth = F.sum(col("growth") * col("market_cap")) / F.sum("market_cap")
    sector_window = Window.partitionBy("sector").orderBy("day")
    return (
        _compute_daily_growth(
            daily_prices(quotes, *weighting_cols), quotes, *weighting_cols
        )
        .where("sector IS NOT NULL AND market_cap > 0 AND growth > 0.5 AND growth < 2")
        .groupBy("sector", "day")
        .agg(count("*").alias("members"), weighted_growth.alias("growth"))
        .withColumn("level", 100 * product("growth").over(sector_window))
    )


def compute_sector_relative_valuation(
    fundamentals: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Return each positive P/E with its sector's exact daily median and fraction of cheaper peers."""
    joined = join_daily(
        daily_fundamentals(fundamentals, "p_l"), daily_quotes(quotes, "sector")
    )
    valuations = materialize(joined.where("p_l > 0 AND sector IS NOT NULL"))
    is_median_row = (2 * col("position") - col("peers")).between(0, 2)
    middle_value = when(is_median_row, col("p_l"))
    sector_groups = (
        OrderedGroups.of(valuations, ["day", "sector"], ["p_l", "ticker"])
        .ranked()
        .overall(peers=row_count())
        .overall(low_middle=min_of(middle_value), high_middle=max_of(middle_value))
    )
    median = ((col("low_middle") + col("high_middle")) / 2).alias("sector_median")
    cheaper_share = (col("below") / col("peers")).alias("cheaper_share")
    return sector_groups.rows.select(
        "day", "ticker", "sector", "p_l", "peers", median, cheaper_share
    )


def compute_top_ticker_correlations(
    quotes: DataFrame, trades: DataFrame, top_n: int = 50, min_days: int = 20
) -> DataFrame:
    """Compute pairwise Pearson correlations of daily log returns for the most traded tickers.

    The all-pairs self-join is intentional; the number of pairs depends only on `top_n`.
    """
    priced_tickers = daily_prices(quotes).select("ticker").distinct()
    trade_counts = trades.groupBy("ticker").count().join(priced_tickers, "ticker")
    top_rows = trade_counts.orderBy(desc("count"), "ticker").take(top_n)
    top_tickers = [row.ticker for row in top_rows]
    prices = daily_prices(quotes.where(col("ticker").isin(top_tickers)))
    log_returns = _compute_daily_growth(prices, quotes).select(
        "day", "ticker", log("growth")
    )
    both_have_variance = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    correlation = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    return (
        log_returns.toDF("day", "ticker_a", "a")
        .join(log_returns.toDF("day", "ticker_b", "b"), "day")
        .where("ticker_a < ticker_b")
        .groupBy("ticker_a", "ticker_b")
        .agg(
            count("*").alias("days"),
            when(both_have_variance, correlation).alias("correlation"),
        )
        .where(col("days") >= min_days)
    )


def group_tickers_by_issuer(quotes: DataFrame) -> DataFrame:
    """Group tickers into issuers, the connected components of tickers that ever shared a name."""
    normalized_name = nullif(lower(trim("name")), lit("")).alias("name")
    ticker_names = (
        quotes.where("ticker IS NOT NULL").select("ticker", normalized_name).distinct()
    )
    # Link each ticker to the smallest ticker with the same name to avoid generating all pairs.
    edges = materialize(
        with_group_totals(ticker_names, ["name"], first_carrier=F.min("ticker"))
    )
    roots = find_component_roots(edges, "ticker", "first_carrier").toDF(
        "ticker", "root"
    )
    members = (
        edges.groupBy("ticker")
        .agg(count_if(col("ticker") == col("first_carrier")).alias("own_names"))
        .join(roots, "ticker", "left")
        .select("ticker", coalesce("root", "ticker").alias("issuer"), "own_names")
    )
    issuer_aggs = {"group_size": count("*"), "names": F.sum("own_names")}
    return with_group_totals(members, ["issuer"], **issuer_aggs).drop("own_names")
