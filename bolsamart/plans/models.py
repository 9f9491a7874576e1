"""Jobs that fit models to stock and user data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bolsamart.models import peers, recommendations, regressions, sectors
from bolsamart.operators.days import get_latest_day
from bolsamart.sources.inputs import Inputs


def stock_peer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stocks into eight peer groups by valuation, profitability, growth and debt.

    Clusters offer an alternative to sectors for comparing stocks. Only stocks whose latest row has
    all six metrics are included, and cluster IDs are arbitrary.
    """
    return peers.cluster_peers(Inputs(spark, data_dir).fundamentals)


def predict_missing_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each stock's sector from its fundamentals, training on all other stocks.

    Imputes the sector for stocks whose quotes never include one. Predictions are leave-one-out, so
    agreement with `known_sector` indicates how reliable the imputed values are.
    """
    inputs = Inputs(spark, data_dir)
    return sectors.predict_sectors(inputs.fundamentals, inputs.quotes)


def fair_value_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stock's daily P/B with the value predicted by profitability, growth and debt.

    A `relative_price` below 1 means the stock is undervalued relative to its fundamentals. Each day
    gets a separate least squares fit on log P/B, which requires at least five stocks.
    """
    return regressions.estimate_fair_values(Inputs(spark, data_dir).fundamentals)


def forecast_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each ticker's next-day volume over the last month, alongside the actual values.

    Helps assess whether an opportunity can be bought without moving its price. Values are
    log(1 + volume), and `previous` is the naive baseline forecast.
    """
    return regressions.forecast_volumes(Inputs(spark, data_dir).quotes)


def recommend_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new tickers per user, training on purchases before the last quoted month.

    That month is held out so that recommendations can be evaluated against actual purchases.
    """
    inputs = Inputs(spark, data_dir)
    latest_day = get_latest_day(inputs.quotes)
    return recommendations.recommend(
        inputs.trades, inputs.quotes, latest_day and latest_day.replace(day=1)
    )
