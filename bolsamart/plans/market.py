"""Reports on prices, sectors and issuers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bolsamart.analytics import market, splits
from bolsamart.sources.inputs import Inputs


def price_rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's daily price, growth, 20-day mean and volatility, and drawdown.

    These series feed price charts. Windows count only the days on which the ticker has a price, and
    yield null until they are full. `of_peak` is the close divided by the running maximum close.
    """
    return market.compute_rolling_stats(Inputs(spark, data_dir).quotes)


def weekly_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each ticker's closing prices and volume by ISO week.

    A bar runs from Monday to Sunday, even across a year boundary. Days without a positive close are
    excluded.
    """
    return market.build_weekly_bars(Inputs(spark, data_dir).quotes)


def sector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily market-cap-weighted price index per sector.

    Serves as a benchmark for the screen and for portfolios. Daily growth uses the previous quote
    day's sectors and weights, and the index level compounds from a base of 100.
    """
    return market.compute_sector_index(Inputs(spark, data_dir).quotes)


def sector_relative_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stock's P/E with its sector peers on the same day.

    A valuation ratio is only meaningful relative to peers. The median is exact, and loss-making
    stocks are excluded.
    """
    inputs = Inputs(spark, data_dir)
    return market.compute_sector_relative_valuation(inputs.fundamentals, inputs.quotes)


def top_ticker_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of daily returns for the fifty most traded tickers.

    Shows whether popular holdings provide diversification. A pair needs at least twenty overlapping
    days, and its correlation is null if either price is constant over them.
    """
    inputs = Inputs(spark, data_dir)
    return market.compute_top_ticker_correlations(inputs.quotes, inputs.trades)


def issuer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers into issuers as connected components over shared company names.

    Share classes, name changes and takeovers all link tickers transitively. Each group is named
    after its first ticker. Name matching ignores case and surrounding whitespace.
    """
    return market.group_tickers_by_issuer(Inputs(spark, data_dir).quotes)


def share_splits(
    spark: SparkSession, data_dir: str, min_ratio: float = splits.MIN_RATIO
) -> DataFrame:
    """Infer splits and reverse splits, with their ratios, from quotes and fundamentals."""
    inputs = Inputs(spark, data_dir)
    return splits.filter_split_events(
        splits.infer_splits(inputs.quotes, inputs.fundamentals, min_ratio)
    )


def split_adjusted_prices(
    spark: SparkSession, data_dir: str, min_ratio: float = splits.MIN_RATIO
) -> DataFrame:
    """Compute each ticker's split-adjusted daily close and net holdings across users.

    Without adjustment, a split looks like a price crash and pre- and post-split quantities are
    summed together. `factor` is the number of current shares per share on that day. A transient
    price anomaly is flagged `is_outlier` and gets no adjusted value.
    """
    inputs = Inputs(spark, data_dir)
    prices = splits.infer_splits(inputs.quotes, inputs.fundamentals, min_ratio)
    return splits.compute_split_adjusted_history(prices, inputs.trades)
