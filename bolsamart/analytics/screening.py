"""Value screen analytics: rule funnel, threshold sweep, streaks, rankings and backtesting."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    greatest,
    inline,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    min_by,
    posexplode,
    sort_array,
    struct,
    trunc,
    try_divide,
    when,
)

from bolsamart.functions.logic import all_of, any_of, is_true
from bolsamart.functions.screen import VALUE_SCREEN, Rule, Screen, passes_screen
from bolsamart.functions.trades import is_sale
from bolsamart.operators.days import (
    broadcast_daily,
    collect_days,
    build_day_sequence,
    days_to_dataframe,
)
from bolsamart.operators.joins import salted_lookup
from bolsamart.operators.pick import top_per_key
from bolsamart.operators.running import OrderedGroups
from bolsamart.scratch import materialize
from bolsamart.sources.views import (
    TICKER_DAY_KEY,
    daily_screen,
    dated_trades,
    ticker_window,
)


def compute_screening_funnel(
    fundamentals: DataFrame, quotes: DataFrame, screen: Screen = VALUE_SCREEN
) -> DataFrame:
    """Count, per day and rule, the tickers that pass it, pass all rules up to it, or fail only it."""
    rule_results = {
        f"meets_{i}": is_true(rule.holds()) for i, rule in enumerate(screen)
    }
    pass_flags = [col(name) for name in rule_results]

    def build_step_counts(i: int) -> Column:
        return struct(
            lit(i + 1).alias("step"),
            count("*").alias("tickers"),
            count_if(pass_flags[i]).alias("passing"),
            count_if(all_of(pass_flags[: i + 1])).alias("surviving"),
            count_if(
                ~pass_flags[i] & all_of(pass_flags[:i] + pass_flags[i + 1 :])
            ).alias("blocked_alone"),
        )

    return (
        daily_screen(fundamentals, quotes, screen)
        .withColumns(rule_results)
        .groupBy("day")
        .agg(array(*map(build_step_counts, range(len(screen)))).alias("steps"))
        .select("day", inline("steps"))
    )


def sweep_thresholds(
    fundamentals: DataFrame,
    quotes: DataFrame,
    min_liquidities: Sequence[int] = (10_000, 100_000, 1_000_000),
    max_p_vp_pcts: Sequence[int] = (75, 100, 150),
    min_roic_pcts: Sequence[int] = (5, 10, 15),
) -> DataFrame:
    """Count passing rows, and their distinct tickers and days, for each threshold combination."""
    rule_grid = {
        "min_liquidity": {
            limit: Rule("liquidez_2_meses", ">", limit) for limit in min_liquidities
        },
        "max_p_vp_pct": {
            limit: Rule("p_vp", "<", limit / 100) for limit in max_p_vp_pcts
        },
        "min_roic_pct": {
            limit: Rule("roic", ">", limit / 100) for limit in min_roic_pcts
        },
    }
    swept_metrics = {
        rule.metric for axis in rule_grid.values() for rule in axis.values()
    }
    predicates = [
        [rule.holds() for rule in axis.values()] for axis in rule_grid.values()
    ]
    combinations = list(product(*rule_grid.values()))
    # Use one counter per combination instead of duplicating rows, grouped by ticker and by day.
    hit_counts = (
        daily_screen(fundamentals, quotes, VALUE_SCREEN)
        .where(
            passes_screen(
                [rule for rule in VALUE_SCREEN if rule.metric not in swept_metrics]
            )
        )
        .where(all_of(map(any_of, predicates)))
        .groupingSets([["ticker"], ["day"]], *TICKER_DAY_KEY)
        .agg(
            array(
                *(count_if(all_of(combination)) for combination in product(*predicates))
            ).alias("hits")
        )
    )
    zeros = array_repeat(lit(0), len(combinations))
    zero_counts = hit_counts.sparkSession.range(1).select(zeros.alias("hits"))
    has_hits = col("hits") > 0
    thresholds = (lit(list(limits))[col("mix")] for limits in zip(*combinations))
    return (
        hit_counts.unionByName(zero_counts, allowMissingColumns=True)
        .select(*TICKER_DAY_KEY, posexplode("hits").alias("mix", "hits"))
        .groupBy(
            *(threshold.alias(name) for name, threshold in zip(rule_grid, thresholds))
        )
        .agg(
            F.sum(when(isnull("ticker"), col("hits"))).alias("hits"),
            count_if(has_hits & isnotnull("ticker")).alias("tickers"),
            count_if(has_hits & isnotnull("day")).alias("days"),
        )
    )


def find_passing_streaks(
    fundamentals: DataFrame, quotes: DataFrame, screen: Screen = VALUE_SCREEN
) -> DataFrame:
    """Find each ticker's streaks of consecutive passing rows and the failing row that ended each."""
    is_passing, day = col("passes"), col("day")
    preceding_window = ticker_window().rowsBetween(Window.unboundedPreceding, -1)
    return (
        daily_screen(fundamentals, quotes, screen)
        .withColumn("earlier_failures", count_if(~is_passing).over(preceding_window))
        .groupBy("ticker", "earlier_failures")
        .agg(
            F.min(day).alias("first_day"),
            F.max(when(is_passing, day)).alias("last_day"),
            count_if(is_passing).alias("snapshots"),
            min_by("cotacao", day).alias("entry_price"),
            F.max(when(~is_passing, day)).alias("exit_day"),
            F.max(when(~is_passing, col("cotacao"))).alias("exit_price"),
        )
        .where("snapshots > 0")
        .drop("earlier_failures")
    )


def build_shortlist(
    fundamentals: DataFrame,
    quotes: DataFrame,
    top_n: int = 10,
    screen: Screen = VALUE_SCREEN,
) -> DataFrame:
    """Return each day's top passing stocks by the sum of their low-EV/EBIT and high-ROIC ranks."""
    id_cols = [*TICKER_DAY_KEY, "ev_ebit", "roic"]
    passing_stocks = daily_screen(
        fundamentals, quotes, screen, "ev_ebit", "roic"
    ).where(passes_screen(screen))
    criteria = [
        col("ev_ebit").alias("cheap_rank"),
        (-col("roic")).alias("quality_rank"),
    ]
    unpivoted = materialize(
        passing_stocks.unpivot(id_cols, criteria, "criterion", "value")
    )

    def pivot_rank(criterion: str) -> Column:
        return F.max(when(col("criterion") == criterion, col("below") + 1)).alias(
            criterion
        )

    ranked = OrderedGroups.of(
        unpivoted, ["day", "criterion"], ["value", "ticker"]
    ).ranked()
    stock_ranks = ranked.rows.groupBy(*id_cols).agg(
        pivot_rank("cheap_rank"), pivot_rank("quality_rank")
    )
    combined_rank = col("cheap_rank") + col("quality_rank")
    top_stocks = top_per_key(stock_ranks, ["day"], [combined_rank, "ticker"], top_n)
    return top_stocks.select(
        "day", "place", "ticker", "cheap_rank", "quality_rank", "ev_ebit", "roic"
    )


def _with_cumulative_growth(monthly_growth: DataFrame) -> DataFrame:
    """Add `cumulative_growth` to each monthly row. Months without picks leave it unchanged."""
    growth_factors = array_compact(
        F.slice("months.pick_growth", 1, col("position") + 1)
    )
    cumulative_growth = aggregate(
        growth_factors, lit(1.0), lambda acc, growth: acc * growth
    )
    return (
        monthly_growth.agg(sort_array(collect_list(struct("*"))).alias("months"))
        .select("months", posexplode("months").alias("position", "month"))
        .select("month.*", cumulative_growth.alias("cumulative_growth"))
    )


def backtest(
    fundamentals: DataFrame, quotes: DataFrame, screen: Screen = VALUE_SCREEN
) -> DataFrame:
    """Compare equal-weight growth of the picks and all stocks, rebalanced on each month's first run."""
    by_month = fundamentals.groupBy(trunc("day", "month"))
    rebalance_days = collect_days(by_month.agg(F.min("day").alias("day")))
    periods = build_day_sequence(
        days_to_dataframe(fundamentals.sparkSession, rebalance_days)
    ).select("day", "next_day")
    is_rebalance_day = col("day").isin(rebalance_days)
    period_growth = (
        daily_screen(
            fundamentals.where(is_rebalance_day), quotes.where(is_rebalance_day), screen
        )
        .where("cotacao > 0")
        .withColumn("next_day", lead("day").over(ticker_window()))
        .withColumn("growth", lead("cotacao").over(ticker_window()) / col("cotacao"))
        .groupBy("day", "next_day")
        .agg(
            count("*").alias("universe"),
            count_if("passes").alias("picks"),
            avg("growth").alias("universe_growth"),
            avg(when(col("passes"), col("growth"))).alias("pick_growth"),
        )
    )
    return _with_cumulative_growth(
        periods.where("next_day IS NOT NULL")
        .join(broadcast_daily(period_growth), ["day", "next_day"], "left")
        .fillna({"universe": 0, "picks": 0})
        .withColumnsRenamed({"day": "start_day", "next_day": "end_day"})
    )


def count_screened_purchases(
    trades: DataFrame,
    fundamentals: DataFrame,
    quotes: DataFrame,
    screen: Screen = VALUE_SCREEN,
) -> DataFrame:
    """Count each user's purchases: in total, with a same-day snapshot, and passing the screen."""
    screen_results = daily_screen(fundamentals, quotes, screen).select(
        *TICKER_DAY_KEY, "passes"
    )
    purchases = dated_trades(trades).where((col("quantidade") > 0) & ~is_sale())
    return (
        salted_lookup(purchases, screen_results, TICKER_DAY_KEY, salt_by=["line_id"])
        .groupBy("usuario_id")
        .agg(
            count("*").alias("purchases"),
            count("passes").alias("covered"),
            count_if("passes").alias("on_screen"),
        )
        .withColumn("share", try_divide("on_screen", "covered"))
    )


def compute_capped_weights(
    fundamentals: DataFrame,
    quotes: DataFrame,
    cap: float = 0.1,
    screen: Screen = VALUE_SCREEN,
) -> DataFrame:
    """Weight each day's passing stocks by market value, redistributing any weight above `cap`.

    If the j largest are capped, the scale factor for the rest is (1 - j * cap) divided by their
    total value, and the correct factor is the maximum over j. Fewer than 1 / cap stocks can be
    capped, so this needs only the largest few and the total of the rest, with no iteration or
    full sort per day.
    """
    passing_stocks = daily_screen(fundamentals, quotes, screen).where(
        passes_screen(screen)
    )
    constituents = materialize(
        passing_stocks.where("market_cap > 0").select("day", "ticker", "market_cap")
    )
    top_n = math.ceil(1 / cap)
    largest_stocks = top_per_key(
        constituents, ["day"], [desc("market_cap"), "ticker"], top_n
    )
    day_window = Window.partitionBy("day")
    scale_factor = (1 - col("capped") * col("cap")) / col("uncapped_value")
    daily_factors = (
        constituents.join(
            broadcast_daily(largest_stocks.drop("market_cap")), TICKER_DAY_KEY, "left"
        )
        .groupBy("day", coalesce(col("place") - 1, lit(top_n)).alias("capped"))
        .agg(F.sum("market_cap").alias("value"), count("*").alias("members"))
        .withColumn("cap", greatest(lit(cap), 1 / F.sum("members").over(day_window)))
        .withColumn(
            "uncapped_value", F.sum("value").over(day_window.orderBy(desc("capped")))
        )
        .groupBy("day", "cap")
        .agg(F.max(scale_factor).alias("factor"))
    )
    weight = least("cap", col("factor") * col("market_cap"))
    with_factors = constituents.join(broadcast_daily(daily_factors), "day")
    return with_factors.select(*constituents.columns, weight.alias("weight"))
