"""Approximate aggregations using fixed-size sketches, built per task and merged by Spark."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    substring_index,
    trunc,
    year,
)

from bolsamart.functions.totals import sum_columns
from bolsamart.sources.views import TICKER_DAY_KEY, daily_fundamentals, dated_trades
from bolsamart.storage.table import Table
from bolsamart.warehouse.layout import Warehouse

SCREENED_METRICS = (
    "p_l",
    "p_vp",
    "ev_ebit",
    "liq2meses",
    "roic",
    "divyield",
    "cresc_rec5a",
)
PERCENTILES = (10, 50, 90)

# 2**14 HyperLogLog registers give a standard error of 0.8% in at most 16 KB.
_REGISTER_BITS = 14
# A quantile's relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000
# Parallelism of the first stage of merging one year's sketches.
_FIRST_STAGE_MERGE_GROUPS = 1000


def trader_summaries_table(warehouse: Warehouse) -> Table:
    """Return the gold table that stores the output of `build_trader_summaries`."""
    schema = "ticker string, month date, trades bigint, traders binary"
    return Table(warehouse.spark, f"{warehouse.root}/gold/trader_summaries", schema)


def build_trader_summaries(trades: DataFrame) -> DataFrame:
    """Build a trade count and a mergeable HyperLogLog sketch of traders per ticker and month."""
    trader_sketch = hll_sketch_agg("usuario_id", _REGISTER_BITS)
    return (
        dated_trades(trades)
        .dropna(subset=TICKER_DAY_KEY)
        .groupBy("ticker", trunc("day", "month").alias("month"))
        .agg(count("*").alias("trades"), trader_sketch.alias("traders"))
    )


def estimate_distinct_traders(summaries: DataFrame) -> DataFrame:
    """Estimate distinct traders per ticker, by month and over `all` months, from summaries alone.

    Multiple summaries for a month are merged, so new ones can be appended incrementally.
    """
    year_month = substring_index(col("month").cast("string"), "-", 2)
    estimated_users = hll_sketch_estimate(hll_union_agg("traders"))
    return (
        summaries.withColumn("period", explode(array(year_month, lit("all"))))
        .groupBy("ticker", "period")
        .agg(F.sum("trades").alias("trades"), estimated_users.alias("users"))
    )


def estimate_indicator_quantiles(
    fundamentals: DataFrame, metrics: Sequence[str] = SCREENED_METRICS
) -> DataFrame:
    """Estimate the daily `PERCENTILES` of each metric across all tickers."""

    def summarize_metric(metric: str) -> Column:
        probabilities = [percentile / 100 for percentile in PERCENTILES]
        return struct(
            lit(metric).alias("metric"),
            count(metric).alias("n"),
            percentile_approx(metric, probabilities, _PERCENTILE_ACCURACY).alias(
                "quantiles"
            ),
        )

    quantile_cols = (
        col("quantiles")[i].alias(f"p{percentile}")
        for i, percentile in enumerate(PERCENTILES)
    )
    return (
        daily_fundamentals(fundamentals, *metrics)
        .groupBy("day")
        .agg(array(*map(summarize_metric, metrics)).alias("summaries"))
        .select("day", inline("summaries"))
        .where("n > 0")
        .select("day", "metric", "n", *quantile_cols)
    )


def find_frequent_tickers(trades: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find tickers with at least `min_share` of a year's trades; some just below may be included.

    A frequent-items sketch of this size has an error under a fifth of `min_share`, so filtering at
    75% of `min_share` misses no heavy hitter. Every task builds a sketch for the current year, so
    they are merged in two stages.
    """
    top_k = lit(math.ceil(2 / min_share))
    max_items_tracked = lit(math.ceil(15 / min_share))
    sketch = call_function("approx_top_k_accumulate", col("ticker"), max_items_tracked)
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    frequent_items = call_function("approx_top_k_estimate", merged_sketch, top_k)
    return (
        dated_trades(trades)
        .dropna(subset=TICKER_DAY_KEY)
        .withColumn("merger", spark_partition_id() % _FIRST_STAGE_MERGE_GROUPS)
        .groupBy(year("day").alias("ano"), "merger")
        .agg(count("*").alias("year_trades"), sketch.alias("sketch"))
        .groupBy("ano")
        .agg(*sum_columns("year_trades"), frequent_items.alias("frequent"))
        .select("ano", inline("frequent").alias("ticker", "trades"), "year_trades")
        .where(col("trades") >= 0.75 * min_share * col("year_trades"))
    )
