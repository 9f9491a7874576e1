"""Reports on the value screen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bolsamart.analytics import screening, sketches
from bolsamart.sources.inputs import Inputs


def screen_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per day, the stocks remaining after each rule and those excluded by that rule alone.

    Shows which threshold is the binding constraint. Steps follow the order of `VALUE_SCREEN`, and a
    missing value fails its rule.
    """
    inputs = Inputs(spark, data_dir)
    return screening.compute_screening_funnel(inputs.fundamentals, inputs.quotes)


def screen_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the screen over 27 combinations of liquidity, P/B and ROIC thresholds.

    Shows how sensitive the result is to the thresholds. Every combination has a row, even if no
    stock passes.
    """
    inputs = Inputs(spark, data_dir)
    return screening.sweep_thresholds(inputs.fundamentals, inputs.quotes)


def opportunity_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates and prices at which each stock entered and exited the screen.

    A passing streak ends at the ticker's first failing row; a day with no row does not end it. The
    exit is null while the streak is ongoing.
    """
    inputs = Inputs(spark, data_dir)
    return screening.find_passing_streaks(inputs.fundamentals, inputs.quotes)


def top_opportunities_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten screened stocks by combined valuation and return on capital rank.

    The screen itself is only pass/fail; this ranks the stocks that pass. Equal values share a rank,
    and ties in the combined rank are broken by ticker.
    """
    inputs = Inputs(spark, data_dir)
    return screening.build_shortlist(inputs.fundamentals, inputs.quotes)


def screen_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the monthly equal-weight growth of screened stocks against that of all stocks.

    Stocks are selected on each month's first run and held until the next month's. A stock needs
    positive entry and exit prices. Prices are not adjusted for splits or dividends.
    """
    inputs = Inputs(spark, data_dir)
    return screening.backtest(inputs.fundamentals, inputs.quotes)


def purchases_on_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each user's purchases that passed the screen on the trade date.

    Shows which users follow the screen. The denominator is the `covered` purchases: those whose
    stock has fundamentals on that exact date.
    """
    inputs = Inputs(spark, data_dir)
    return screening.count_screened_purchases(
        inputs.trades, inputs.fundamentals, inputs.quotes
    )


def capped_screen_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each day's screened stocks by market cap, capping each weight at ten percent.

    This turns the screen into a portfolio that no large-cap stock dominates. Excess weight is
    redistributed proportionally to the other stocks. With ten stocks or fewer, weights are equal.
    """
    inputs = Inputs(spark, data_dir)
    return screening.compute_capped_weights(inputs.fundamentals, inputs.quotes)


def approx_indicator_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily market-wide quantiles of the screening indicators, for setting thresholds.

    Each percentile is an observed value, with a rank error of at most 0.1% of the count.
    """
    return sketches.estimate_indicator_quantiles(Inputs(spark, data_dir).fundamentals)
