"""Entry points that run each streaming job over the available files. Pass `root` to resume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bolsamart.sources.inputs import Inputs
from bolsamart.streaming import feeds, trading
from bolsamart.streaming.base import StreamingJob
from bolsamart.warehouse.layout import Warehouse


def _run_streaming_job(
    job: type[StreamingJob], spark: SparkSession, data_dir: str, root: str | None
) -> DataFrame:
    return job(Inputs(spark, data_dir), Warehouse.at(spark, root)).catch_up()


def stream_page_landing(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Land pages as they arrive and report each page's latest usable fetch, rows and tickers.

    The latest fetch per day and page is determined by fetch time, not arrival order. Unusable
    fetches are quarantined.
    """
    return _run_streaming_job(feeds.PageLanding, spark, data_dir, root)


def stream_quote_ingest(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest quotes into a history table, keeping the first landed row per ticker and day.

    Unlike silver, this table has no duplicates or null tickers. An earlier row that arrives late
    replaces the stored one.
    """
    return _run_streaming_job(feeds.QuoteIngest, spark, data_dir, root)


def stream_latest_quote_board(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain the latest price per ticker from incoming JSON quote payloads.

    Only positive closing prices count as observations, and a late-arriving fetch never overwrites
    a newer price. Unusable fetches are quarantined.
    """
    return _run_streaming_job(feeds.QuoteBoard, spark, data_dir, root)


def stream_opportunity_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Emit one alert for each new state in which a stock passes the value screen.

    Alerts are deduplicated and reach users without waiting for the daily batch. Reruns are
    included because they may contain a new state.
    """
    return _run_streaming_job(feeds.OpportunityAlerts, spark, data_dir, root)


def stream_positions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update each user's share positions as trades arrive.

    Closed and negative positions are retained. Trades are applied regardless of date, so backdated
    entries are never dropped.
    """
    return _run_streaming_job(trading.Positions, spark, data_dir, root)


def stream_weekly_trade_flows(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain weekly buy and sell totals per ticker, with no cutoff for late-arriving trades.

    Each trade updates the totals for the Monday-to-Sunday week containing its trade date.
    """
    return _run_streaming_job(trading.WeeklyFlows, spark, data_dir, root)


def stream_trade_pricing(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Price each trade using its same-day quote, regardless of which arrives first.

    A trade is emitted only once its quote is available. The first landed quote per ticker and day
    is used, so duplicate quotes cannot cause join fan-out.
    """
    return _run_streaming_job(trading.TradePricing, spark, data_dir, root)
