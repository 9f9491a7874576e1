"""Reports on trading activity across all users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bolsamart.analytics import activity, sketches
from bolsamart.sources.inputs import Inputs
from bolsamart.warehouse.layout import Warehouse


def trade_flows_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up purchases and sales by year, month and asset type, with subtotals.

    `level` is the number of active grouping columns; rolled-up columns show 0 or '*'. Values use
    same-day prices, so `priced` reports how many trades they cover.
    """
    inputs = Inputs(spark, data_dir)
    return activity.rollup_trade_flows(
        inputs.trades, inputs.fundamentals, inputs.quotes
    )


def top_traded_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten tickers per month by number of distinct traders.

    Ranking by user count first keeps one very active account from dominating. Tickers that differ
    only in case or surrounding whitespace are merged.
    """
    return activity.get_top_traded_tickers(Inputs(spark, data_dir).trades)


def co_held_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five tickers most often held together with each ticker.

    A pair needs at least three common holders. Popular tickers co-occur with everything, so `lift`
    measures how much more often a pair occurs than expected by chance.
    """
    return activity.find_co_held_tickers(Inputs(spark, data_dir).trades)


def similar_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users who bought nearly the same tickers, such as duplicate accounts.

    Both users need at least five tickers, with a Jaccard similarity of at least 80%. There are no
    false negatives, and the reported set sizes are exact.
    """
    return activity.find_similar_buyers(Inputs(spark, data_dir).trades)


def approx_distinct_traders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct traders per ticker, monthly and overall, from stored mergeable sketches.

    Distinct counts are not additive across months, but sketches can be merged, so any period can be
    queried without rescanning the trades. The standard error is under one percent.
    """
    sketch_table = sketches.trader_summaries_table(Warehouse.temporary(spark))
    sketch_table.append(sketches.build_trader_summaries(Inputs(spark, data_dir).trades))
    return sketches.estimate_distinct_traders(sketch_table.read())


def approx_heavy_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: tickers with roughly one percent or more of a year's trades.

    These are also the hot keys in every join on trades. Counts come from a fixed-size sketch and
    are approximate; the yearly total is exact.
    """
    return sketches.find_frequent_tickers(Inputs(spark, data_dir).trades)
