"""One-day value at risk (VaR) of current holdings, by historical simulation."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    greatest,
    lit,
    sequence,
    sort_array,
    try_divide,
    when,
    zeroifnull,
)

from bolsamart.analytics.portfolios import value_open_positions
from bolsamart.operators.days import (
    broadcast_daily,
    collect_days,
    build_day_sequence,
    days_to_dataframe,
)
from bolsamart.operators.joins import salted_lookup
from bolsamart.scratch import materialize
from bolsamart.sources.views import daily_quotes

# Scenarios are pivoted into blocks, one column each, to avoid a row per holding and day.
_SCENARIO_BLOCK_COLUMNS = [f"scenario_{i}" for i in range(32)]
# The tail is the worst 1/N of scenarios.
_TAIL_DENOMINATOR = 20


def _build_scenario_blocks(
    quotes: DataFrame, scenario_days: Sequence[date]
) -> DataFrame:
    """Pivot scenario growth factors to one row per quoted ticker and `block`, defaulting to 1."""
    block_count = max(math.ceil(len(scenario_days) / len(_SCENARIO_BLOCK_COLUMNS)), 1)
    indexed_days = build_day_sequence(
        days_to_dataframe(quotes.sparkSession, scenario_days)
    ).select("day", "day_no")
    growth = greatest(1 + zeroifnull("change") / 100, lit(0.0))
    day_no = col("day_no")
    observed_growth = (
        daily_quotes(quotes, "change")
        .join(broadcast_daily(indexed_days), "day")
        .groupBy(
            "ticker",
            floor(day_no / len(_SCENARIO_BLOCK_COLUMNS)).cast("int").alias("block"),
        )
        .agg(
            *(
                F.max(when(day_no % len(_SCENARIO_BLOCK_COLUMNS) == i, growth)).alias(
                    name
                )
                for i, name in enumerate(_SCENARIO_BLOCK_COLUMNS)
            )
        )
    )
    tickers = quotes.select("ticker").distinct()
    ticker_blocks = tickers.withColumn(
        "block", explode(sequence(lit(0), lit(block_count - 1)))
    )
    return ticker_blocks.join(observed_growth, ["ticker", "block"], "left").fillna(
        1.0, _SCENARIO_BLOCK_COLUMNS
    )


def compute_value_at_risk(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute the current, worst-case, 95% confidence and mean tail value of each user's longs.

    Each weekday with quotes is one scenario, so the number of days bounds the outcomes per user.
    """
    scenario_days = [day for day in collect_days(quotes) if day.weekday() < 5]
    holdings = value_open_positions(trades, quotes).where("market_value > 0")
    holdings = materialize(holdings.select("usuario_id", "ticker", "market_value"))
    market_value = col("market_value")
    tail_size = math.ceil(len(scenario_days) / _TAIL_DENOMINATOR)
    simulated_values = (
        salted_lookup(
            holdings,
            _build_scenario_blocks(quotes, scenario_days),
            ["ticker"],
            salt_by=["usuario_id"],
        )
        .groupBy("usuario_id", "block")
        .agg(
            count("*").alias("holdings"),
            F.sum(market_value).alias("market_value"),
            array(
                *(F.sum(market_value * col(name)) for name in _SCENARIO_BLOCK_COLUMNS)
            ).alias("outcomes"),
        )
    )
    unpadded_outcomes = F.slice(
        "outcomes", 1, len(scenario_days) - col("block") * len(_SCENARIO_BLOCK_COLUMNS)
    )
    tails = simulated_values.groupBy("usuario_id").agg(
        F.max("holdings").alias("holdings"),
        F.max(market_value).alias("market_value"),
        F.slice(
            sort_array(flatten(collect_list(unpadded_outcomes))), 1, tail_size
        ).alias("tail"),
    )
    tail_sum = aggregate("tail", lit(0.0), lambda acc, outcome: acc + outcome)
    return tails.select(
        *tails.columns[:-1],
        array_min("tail").alias("worst_value"),
        array_max("tail").alias("value_95"),
        try_divide(tail_sum, lit(tail_size)).alias("tail_value"),
    )
