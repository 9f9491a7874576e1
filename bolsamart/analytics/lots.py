"""Cost basis per position: moving average cost and FIFO lot matching.

Both are normally sequential loops over a ledger. Here they are expressed as running sums and
minima, which can be partitioned, so even a position with a third of all trades uses many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    exp,
    expm1,
    least,
    log1p,
    struct,
    try_divide,
    when,
)

from bolsamart.operators.days import get_latest_day
from bolsamart.operators.joins import as_of_join
from bolsamart.operators.running import OrderedGroups, max_of, min_of, sum_of
from bolsamart.sources.views import POSITION_KEY, daily_prices, effective_trades


def _build_position_ledgers(
    trades: DataFrame, sized_like: DataFrame | None = None
) -> OrderedGroups:
    """Order effective trades per position and add `bought_so_far`, `held_before` and `given_up`.

    `given_up` is the quantity sold, capped at the shares held. The running minimum of the uncapped
    balance tracks the cumulative oversold quantity, so the holding is the balance minus that minimum.
    """
    balance_before = col("balance") - col("change")
    return (
        OrderedGroups.of(trades, POSITION_KEY, ["day", "line_id"], sized_like)
        .so_far(balance=sum_of("change"), bought_so_far=sum_of("bought"))
        .so_far(lowest_before=min_of(balance_before))
        .with_columns(held_before=balance_before - col("lowest_before"))
        .with_columns(given_up=least("sold", "held_before"))
    )


def compute_average_cost(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute each position's shares held, moving average cost, proceeds and cost of shares sold.

    A sale reduces the cost basis of every earlier purchase by the same fraction, so a purchase's
    remaining basis is its cost times the product of the fractions retained by all later sales.
    """
    valid_trades = effective_trades(trades)
    priced_trades = as_of_join(
        valid_trades, daily_prices(quotes), "ticker", get_latest_day(quotes)
    )
    shares_sold = col("given_up")
    shares_retained = col("held_before") - col("given_up")
    log_retained_fraction = (
        when(shares_sold == 0, 0.0)
        .when(shares_retained == 0, float("-inf"))
        .otherwise(-log1p(shares_sold / shares_retained))
    )
    cost = col("bought") * col("close")
    shares_held = F.sum(col("bought") - shares_sold)
    return (
        _build_position_ledgers(
            priced_trades.where("close IS NOT NULL"), sized_like=valid_trades
        )
        .from_here_on(log_left=sum_of(log_retained_fraction))
        .rows.groupBy(*POSITION_KEY)
        .agg(
            shares_held.alias("held"),
            try_divide(F.sum(cost * exp("log_left")), shares_held).alias(
                "average_cost"
            ),
            F.sum(shares_sold).alias("sold"),
            F.sum(shares_sold * col("close")).alias("proceeds"),
            F.sum(cost * -expm1("log_left")).alias("sold_cost"),
            F.sum(col("sold") - shares_sold).alias("excess"),
        )
    )


def match_fifo_lots(trades: DataFrame) -> DataFrame:
    """Match sales to purchase lots in FIFO order, with the matched quantity and holding period.

    Numbering a position's shares in purchase order maps each purchase and sale to an interval, and
    matches are interval overlaps. With intervals sorted by start, each overlap begins at the start
    of an interval and pairs the latest purchase with the latest sale.
    """
    is_sale = col("is_sale")
    interval = struct("stop", "line_id", "day")
    start_offset = when(is_sale, col("held_before")).otherwise(col("bought"))
    latest_intervals = (
        _build_position_ledgers(effective_trades(trades))
        .where("NOT is_sale OR given_up > 0")
        .with_columns(start=col("bought_so_far") - start_offset)
        .with_columns(stop=col("start") + col("bought") + col("given_up"))
        .reordered(["start", "is_sale"], keep=["stop", "line_id", "day"])
        .so_far(
            lot=max_of(when(~is_sale, interval)), sale=max_of(when(is_sale, interval))
        )
    )
    return latest_intervals.rows.where("lot.stop > start AND sale.stop > start").select(
        col("sale.line_id").alias("sale_line_id"),
        col("lot.line_id").alias("buy_line_id"),
        *POSITION_KEY,
        (least("lot.stop", "sale.stop") - col("start")).alias("quantity"),
        datediff("sale.day", "lot.day").alias("holding_days"),
    )
