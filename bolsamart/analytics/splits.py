"""Infer stock splits and reverse splits from the feeds, and compute split-adjusted histories.

The feeds do not report splits, so they are detected as a persistent price jump with unchanged
market value. `split_ratio` is the number of new shares per old share (below 1 for a reverse split).
`factor` is the cumulative adjustment factor: the number of current shares per share of that day.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    desc,
    lag,
    lit,
    log,
    reverse,
    sign,
    struct,
    when,
    zeroifnull,
)

from bolsamart.analytics.split_evidence import (
    AGREEMENT_TOLERANCE,
    STEEP_JUMP_RATIO,
    DailyObservation,
    split_ratio,
)
from bolsamart.functions.logic import is_true
from bolsamart.operators.joins import salted_lookup
from bolsamart.scratch import materialize
from bolsamart.sources.views import (
    POSITION_KEY,
    TICKER_DAY_KEY,
    daily_fundamentals,
    daily_prices,
    effective_trades,
    join_daily,
    ticker_window,
)

# Default minimum factor by which a split changes the share count. 11-for-10 is just above it.
MIN_RATIO = 1.08
# Number of non-outlier days on each side of a price jump used to evaluate it.
DAYS_PER_SIDE = 5


def _is_outlier() -> Column:
    """Return whether a close is an outlier rather than a persistent level shift.

    After a level shift, two of the four neighbouring closes still agree with the current one. An
    outlier agrees with fewer, and is not confirmed by the other feed's price either.
    """

    def log_distance(other_price: Column) -> Column:
        return F.abs(log("close") - log(other_price))

    def neighbour_agreement(offset: int) -> Column:
        neighbour = lag("close", offset).over(ticker_window())
        return zeroifnull(sign(math.log(STEEP_JUMP_RATIO) - log_distance(neighbour)))

    is_confirmed = is_true(
        log_distance(col("cotacao")) <= math.log(AGREEMENT_TOLERANCE)
    )
    return (sum(map(neighbour_agreement, (-2, -1, 1, 2))) < 0) & ~is_confirmed


def infer_splits(
    quotes: DataFrame, fundamentals: DataFrame, min_ratio: float = MIN_RATIO
) -> DataFrame:
    """Return daily prices with `is_outlier`, and `split_ratio` set on each first post-split day.

    Spark expressions flag the few days with a large enough price move, and `split_ratio`
    evaluates only those candidates.
    """

    @arrow_udf("double")
    def split_ratio_udf(before: pa.Array, after: pa.Array) -> pa.Array:
        def infer_row_ratio(*windows: list[dict] | None) -> float | None:
            return windows[0] and split_ratio(
                *([DailyObservation(**row) for row in window] for window in windows),
                min_ratio,
            )

        return pa.array(
            map(infer_row_ratio, before.to_pylist(), after.to_pylist()), pa.float64()
        )

    price_window = Window.partitionBy("ticker", "is_outlier").orderBy("day")
    abs_log_return = F.abs(log("close") - log(lag("close").over(price_window)))
    is_candidate = ~col("is_outlier") & (abs_log_return >= math.log(min_ratio) / 2)
    observations = collect_list(struct(*DailyObservation._fields))
    before = when(
        is_candidate,
        reverse(observations.over(price_window.rowsBetween(-DAYS_PER_SIDE, -1))),
    )
    after = when(
        is_candidate, observations.over(price_window.rowsBetween(0, DAYS_PER_SIDE - 1))
    )
    prices = daily_prices(quotes, "change", "market_cap")
    return (
        join_daily(prices, daily_fundamentals(fundamentals, "cotacao", "p_vp"), "left")
        .withColumn("is_outlier", _is_outlier())
        .withColumns({"before": before, "after": after})
        .withColumn(
            "split_ratio", split_ratio_udf.asNondeterministic()("before", "after")
        )
        .select(*TICKER_DAY_KEY, "close", "is_outlier", "split_ratio")
    )


def with_split_factor(ticker_days: DataFrame) -> DataFrame:
    """Add `factor`, the product of all later split ratios. Expects one row per ticker and day."""
    newest_first = Window.partitionBy("ticker").orderBy(desc("day"))
    product = F.product("split_ratio").over(
        newest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    return ticker_days.withColumn("factor", coalesce(product, lit(1.0)))


def filter_split_events(prices: DataFrame) -> DataFrame:
    """Filter the output of `infer_splits` to rows with a detected split."""
    return prices.where("split_ratio IS NOT NULL").select(
        *TICKER_DAY_KEY, "split_ratio", "close"
    )


def with_later_splits(
    trades: DataFrame, prices: DataFrame, how: str = "left"
) -> DataFrame:
    """Add each trade's count of later `splits` and its `factor`, using `infer_splits` output."""
    split_list = collect_list(struct("day", "split_ratio")).alias("listed")
    splits = materialize(filter_split_events(prices).groupBy("ticker").agg(split_list))
    later_splits = F.filter("listed", lambda split: split["day"] > col("day"))
    factor = aggregate(
        later_splits, lit(1.0), lambda acc, split: acc * split["split_ratio"]
    )
    split_columns = {
        "splits": zeroifnull(array_size(later_splits)),
        "factor": coalesce(factor, lit(1.0)),
    }
    joined = salted_lookup(trades, splits, ["ticker"], how, salt_by=["line_id"])
    return joined.withColumns(split_columns).drop("listed")


def compute_split_adjusted_history(prices: DataFrame, trades: DataFrame) -> DataFrame:
    """Add the split-adjusted close and net holding across all users to each `infer_splits` row.

    `held` is the unadjusted holding from the trade sheets, which mixes pre- and post-split shares.
    `adjusted_close` is null for outliers.
    """
    net_flows = (
        effective_trades(trades)
        .groupBy(*TICKER_DAY_KEY)
        .agg(F.sum("change").alias("change"))
    )
    ticker_days = with_split_factor(join_daily(prices, net_flows, "full"))
    change = zeroifnull("change")
    factor = col("factor")
    history_columns = {
        "adjusted_close": when(~col("is_outlier"), col("close") / factor),
        "held": F.sum(change).over(ticker_window()),
        "adjusted_held": F.sum(change * factor).over(ticker_window()),
    }
    return (
        ticker_days.withColumns(history_columns)
        .where("close IS NOT NULL")
        .drop("change")
    )


def compute_split_adjusted_positions(prices: DataFrame, trades: DataFrame) -> DataFrame:
    """Return the recorded and split-adjusted quantities of positions traded before a split."""
    return (
        with_later_splits(effective_trades(trades), prices, "inner")
        .groupBy(*POSITION_KEY)
        .agg(
            F.max("splits").alias("splits"),
            F.sum("change").alias("quantity"),
            F.round(F.sum(col("change") * col("factor")), 6).alias("adjusted_quantity"),
        )
        .where("splits > 0")
    )
