"""Reconcile landed snapshots against silver, against their reruns, and across feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from bolsamart.operators.days import (
    broadcast_daily,
    collect_days,
    build_day_sequence,
    get_distinct_days,
)
from bolsamart.schemas import METRICS
from bolsamart.session import run_concurrently
from bolsamart.sources.views import (
    TICKER_DAY_KEY,
    daily_fundamentals,
    daily_quotes,
    join_daily,
    ticker_window,
    trades_per_day,
)
from bolsamart.warehouse.facts import ARRIVAL_ORDER

_FILE_KEY = ["day", "run_no"]


def _filter_rerun_days(snapshots: DataFrame) -> DataFrame:
    """Filter to non-null tickers on the few days with multiple runs to reduce shuffle size."""
    was_rerun = (F.min("run_no") < F.max("run_no")).alias("was_rerun")
    rerun_days = collect_days(
        snapshots.groupBy("day").agg(was_rerun).where("was_rerun")
    )
    return snapshots.where(col("day").isin(rerun_days) & isnotnull("ticker"))


def _count_rows_per_file(snapshots: DataFrame, source: str) -> DataFrame:
    landed_counts = snapshots.groupBy(*_FILE_KEY).agg(
        count("*").alias("landed"), count_if(isnull("ticker")).alias("null_tickers")
    )
    # Pre-aggregate so that each window partition has only one row per run.
    skipped_counts = (
        _filter_rerun_days(snapshots)
        .groupBy("ticker", *_FILE_KEY)
        .count()
        .withColumn(
            "first_run", F.min("run_no").over(Window.partitionBy(*TICKER_DAY_KEY))
        )
        .where("run_no > first_run")
        .groupBy(*_FILE_KEY)
        .agg(F.sum("count").alias("skipped"))
    )
    return (
        landed_counts.join(broadcast_daily(skipped_counts), _FILE_KEY, "left")
        .fillna({"skipped": 0})
        .withColumns(
            {"source": lit(source), "appended": col("landed") - col("skipped")}
        )
        .select("source", *_FILE_KEY, "landed", "appended", "skipped", "null_tickers")
    )


def compute_high_water_marks(fundamentals: DataFrame, quotes: DataFrame) -> DataFrame:
    """Count appended and skipped rows per landed file, with silver's max ID before and after."""
    fundamentals_counts, quote_counts = run_concurrently(
        quotes.sparkSession,
        lambda: _count_rows_per_file(fundamentals, "fundamentals"),
        lambda: _count_rows_per_file(quotes, "quotes"),
    )
    running_total = F.sum("appended").over(
        Window.partitionBy("source").orderBy(*_FILE_KEY)
    )
    return fundamentals_counts.union(quote_counts).withColumns(
        {
            "max_id_before": running_total - col("appended"),
            "max_id_after": running_total,
        }
    )


def find_rerun_conflicts(fundamentals: DataFrame) -> DataFrame:
    """Find (ticker, day) keys whose latest rerun differs from the row stored in silver."""
    record = struct("run_no", *METRICS)
    arrival_order = struct(*ARRIVAL_ORDER)
    stored, latest = col("stored"), col("newest")
    changed_columns = (
        when(~stored[name].eqNullSafe(latest[name]), name) for name in METRICS
    )
    return (
        _filter_rerun_days(fundamentals)
        .groupBy(*TICKER_DAY_KEY)
        .agg(
            min_by(record, arrival_order).alias("stored"),
            max_by(record, arrival_order).alias("newest"),
        )
        .select(
            *TICKER_DAY_KEY,
            stored["run_no"].alias("stored_run"),
            latest["run_no"].alias("newest_run"),
            stored["cotacao"].alias("stored_cotacao"),
            latest["cotacao"].alias("newest_cotacao"),
            concat_ws(",", *changed_columns).alias("changed_columns"),
        )
        .where("stored_run < newest_run AND changed_columns != ''")
    )


def find_price_mismatches(
    fundamentals: DataFrame, quotes: DataFrame, tolerance_pct: float = 1
) -> DataFrame:
    """Find daily prices that differ between feeds beyond the tolerance, after rounding to cents."""
    price_cents = F.round(col("cotacao") * 100)
    close_cents = F.round(col("close") * 100)
    return (
        join_daily(
            daily_fundamentals(fundamentals, "cotacao"), daily_quotes(quotes, "close")
        )
        .where("cotacao != close")
        .where(
            100 * F.abs(price_cents - close_cents) > tolerance_pct * F.abs(close_cents)
        )
        .withColumn("ratio", try_divide("cotacao", "close"))
    )


def find_coverage_gaps(
    quotes: DataFrame, fundamentals: DataFrame, trades: DataFrame
) -> DataFrame:
    """Find run days missed between a ticker's consecutive quotes and count trades in each gap."""
    run_days = build_day_sequence(get_distinct_days(fundamentals, quotes))
    quoted_days = quotes.where("ticker IS NOT NULL").select(*TICKER_DAY_KEY).distinct()
    missed_runs = col("day_no") - lag("day_no").over(ticker_window()) - 1
    gaps = (
        quoted_days.join(broadcast_daily(run_days), "day")
        .select(
            "ticker",
            lag("next_day").over(ticker_window()).alias("gap_start"),
            col("previous_day").alias("gap_end"),
            missed_runs.cast("bigint").alias("missed_runs"),
        )
        .where("missed_runs > 0")
    )
    gap_days = gaps.withColumn("day", explode(sequence("gap_start", "gap_end")))
    return (
        join_daily(gap_days, trades_per_day(trades), "left")
        .groupBy(*gaps.columns)
        .agg(zeroifnull(F.sum("trades")).alias("trades"))
    )
