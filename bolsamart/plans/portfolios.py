"""Reports on each user's holdings and performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bolsamart.analytics import lots, portfolios, risk, splits, taxes
from bolsamart.sources.inputs import Inputs


def trades_asof_priced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each trade at the latest close as of its date, covering weekends and missed runs.

    Future prices are never used, and `age_days` shows how stale the matched price is. Every trade
    line is kept, with nulls where no earlier price exists.
    """
    inputs = Inputs(spark, data_dir)
    return portfolios.price_trades(inputs.trades, inputs.quotes)


def portfolio_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's positions on the last quote day, with market values and weights.

    Closed positions are excluded and negative ones are kept. Weights are fractions of the user's
    total positive market value, so negative or unpriced positions have no weight.
    """
    inputs = Inputs(spark, data_dir)
    return portfolios.positions(inputs.trades, inputs.quotes)


def split_adjusted_positions(
    spark: SparkSession, data_dir: str, min_ratio: float = splits.MIN_RATIO
) -> DataFrame:
    """Return positions opened before a split, with original and split-adjusted quantities."""
    inputs = Inputs(spark, data_dir)
    prices = splits.infer_splits(inputs.quotes, inputs.fundamentals, min_ratio)
    return splits.compute_split_adjusted_positions(prices, inputs.trades)


def portfolio_daily_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's portfolio value on every quote day.

    This series feeds portfolio charts. Only positive positions are included, each valued at the
    latest close as of that day. Days with no positive position produce no row.
    """
    inputs = Inputs(spark, data_dir)
    return portfolios.compute_daily_portfolio_values(inputs.trades, inputs.quotes)


def portfolio_sector_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each user's holdings by sector, with annual dividends implied by current yields.

    Shows concentration and expected income together. Holdings without a sector are grouped under
    'unknown', and those without a valid yield contribute no income.
    """
    inputs = Inputs(spark, data_dir)
    return portfolios.compute_sector_income(
        inputs.trades, inputs.quotes, inputs.fundamentals
    )


def portfolio_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's one-day value at risk by historical simulation over past weekdays.

    `worst_value` is the lowest simulated portfolio value, `value_95` is the 5th percentile, and
    `tail_value` is the mean of the worst 5%. A ticker with no quoted change on a day is held flat.
    """
    inputs = Inputs(spark, data_dir)
    return risk.compute_value_at_risk(inputs.trades, inputs.quotes)


def average_cost_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each position's moving average cost, sale proceeds and cost of shares sold.

    Realised profit is `proceeds` minus `sold_cost`. Sheets contain no prices, so trades use the
    latest close as of their date. Shares sold beyond the position count only towards `excess`.
    """
    inputs = Inputs(spark, data_dir)
    return lots.compute_average_cost(inputs.trades, inputs.quotes)


def fifo_lot_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match sales to purchase lots in FIFO order.

    Returns one row per matched sale and purchase, with the holding period. Any sold quantity not
    covered by an earlier purchase stays unmatched.
    """
    return lots.match_fifo_lots(Inputs(spark, data_dir).trades)


def money_weighted_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's daily internal rate of return from their trades and final holdings.

    Unlike a price return, it reflects the timing of cash flows. The rate is null unless the net
    present value clearly changes sign between -5% and 5% per day.
    """
    inputs = Inputs(spark, data_dir)
    return portfolios.compute_money_weighted_returns(inputs.trades, inputs.quotes)


def capital_gains_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly gains and tax per user and category, with exemptions and loss carryforwards.

    Returns one row per user, month and category with a sale: 'ordinary', 'day_trade' or 'fund'.
    Every sale is either taxed or reported with the reason it is not; see `analytics.taxes` for the
    rules.
    """
    inputs = Inputs(spark, data_dir)
    priced_trades = taxes.price_trades_with_fees(
        inputs.trades, inputs.executions, inputs.quotes, inputs.fundamentals
    )
    return taxes.compute_capital_gains(priced_trades, inputs.quotes, inputs.users)
