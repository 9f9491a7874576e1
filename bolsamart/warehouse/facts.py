"""Builders for the three fact tables. Lookup tables are deduplicated by join key to avoid fan-out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, min_by

from bolsamart.functions.screen import VALUE_SCREEN, Screen, passes_screen
from bolsamart.functions.trades import signed_quantity
from bolsamart.operators.conform import conform_to_schema
from bolsamart.operators.days import broadcast_daily
from bolsamart.operators.joins import lookup, never_broadcast, salted_lookup
from bolsamart.operators.pick import first_per_key
from bolsamart.schemas import GOLD_SCHEMAS, INDICATORS, STATE_METRICS
from bolsamart.scratch import materialize
from bolsamart.session import run_concurrently
from bolsamart.sources.views import TICKER_DAY_KEY, dated_trades
from bolsamart.warehouse.dimensions import (
    ASSET_COLUMNS,
    TRADE_TYPE_COLUMNS,
    USER_COLUMNS,
    build_dimension,
)

ARRIVAL_ORDER = ["run_no", "line_id"]
STATE_KEY = ["ticker", *STATE_METRICS]


def with_day_column(history: DataFrame) -> DataFrame:
    """Rename a silver history's `extracted_date` to `day` to match the landed tables."""
    return history.withColumnRenamed("extracted_date", "day")


def with_quote_fallback(
    fundamentals: DataFrame, quotes: DataFrame, order: Sequence[str], *extra: Column
) -> DataFrame:
    """Fill a null `cotacao` with the close of the first quote for the same ticker and `day`.

    Quotes are ranked by `order`. `extra` adds output columns derived from the ordering columns.
    """
    ticker_quotes = quotes.where("ticker IS NOT NULL").select(
        *TICKER_DAY_KEY, *order, "close"
    )
    first_quotes = first_per_key(ticker_quotes, TICKER_DAY_KEY, order).select(
        *TICKER_DAY_KEY, "close", *extra
    )
    joined_df = lookup(fundamentals, never_broadcast(first_quotes), TICKER_DAY_KEY)
    return joined_df.withColumn("cotacao", coalesce("cotacao", "close")).drop("close")


def _with_date_key(df: DataFrame, calendar: DataFrame) -> DataFrame:
    date_keys = calendar.select("data", "id").toDF("day", "tempo_id")
    return df.join(broadcast_daily(date_keys), "day", "left")


def indicators(
    fundamentals: DataFrame, quotes: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Build one fact row per silver fundamentals row. `acao_id` is the same-day quote's silver id."""
    quote_id = col("id").alias("acao_id")
    priced_df = with_quote_fallback(
        with_day_column(fundamentals), with_day_column(quotes), ["id"], quote_id
    )
    return conform_to_schema(
        _with_date_key(priced_df, calendar), GOLD_SCHEMAS["fact_indicadores"]
    )


def apply_screen(indicators_df: DataFrame, screen: Screen = VALUE_SCREEN) -> DataFrame:
    """Filter to the rows whose 32-bit float metrics pass the screen."""
    return indicators_df.where(passes_screen(screen, "float"))


def find_opportunities(
    indicators_df: DataFrame,
    screen: Screen = VALUE_SCREEN,
    order: Sequence[str] = ("id",),
) -> DataFrame:
    """Apply the screen and deduplicate by ticker and state metrics, keeping the first row."""
    screen_only_metrics = [
        metric for metric in INDICATORS if metric not in STATE_METRICS
    ]
    screened_df = apply_screen(indicators_df, screen).drop(*screen_only_metrics)
    return first_per_key(screened_df, STATE_KEY, order)


def with_trade_value(trades: DataFrame) -> DataFrame:
    """Negate the quantity of sales and add `valor_total`, which keeps the original sign."""
    total_value = col("cotacao").cast("float") * col("quantidade").cast("float")
    return trades.withColumns(
        {"quantidade": signed_quantity(), "valor_total": total_value}
    )


def with_type_key(
    trades: DataFrame, trade_types: DataFrame, null_safe: bool = False
) -> DataFrame:
    """Add `tipo_id`. Trades with a null type column match only if `null_safe` is set.

    Trade types are free text with unbounded cardinality, so Spark decides whether to broadcast.
    """
    type_keys = trade_types.withColumnRenamed("id", "tipo_id")
    return lookup(trades, type_keys, TRADE_TYPE_COLUMNS, null_safe=null_safe)


def _deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the lowest-`id` row per key. Duplicates are rare, so only keys are shuffled to find them."""
    key_counts = df.groupBy(*keys).agg(
        count("*").alias("rows"), F.min("id").alias("first_id")
    )
    duplicate_keys = materialize(key_counts.where("rows > 1").drop("rows"))
    return lookup(
        df, duplicate_keys, keys, "left_anti", where=col("id") > col("first_id")
    )


def build_trade_facts(
    trades: DataFrame,
    indicators_df: DataFrame,
    calendar: DataFrame,
    trade_types: DataFrame,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Build one fact row per silver trade, using only the indicators from the trade date.

    Skewed keys are detected from `trades`. If it is not materialized, pass `sized_like` to sample
    rows with the same distribution instead. `indicators_df` is scanned twice.
    """
    join_keys = ["ticker", "tempo_id"]
    deduped_df = _deduplicate_by_key(
        indicators_df.dropna(subset=join_keys), join_keys
    ).drop("id")
    keyed_df = _with_date_key(
        with_type_key(dated_trades(trades), trade_types), calendar
    )
    sampling_df = _with_date_key(
        dated_trades(trades if sized_like is None else sized_like), calendar
    )
    priced_df = salted_lookup(
        keyed_df, deduped_df, join_keys, salt_by=["id"], sized_like=sampling_df
    )
    return conform_to_schema(
        with_trade_value(priced_df), GOLD_SCHEMAS["fact_negociacoes"]
    )


def with_same_day_price(
    trades: DataFrame,
    fundamentals: DataFrame,
    quotes: DataFrame,
    trade_key: Sequence[str],
) -> DataFrame:
    """Add the same price and value as the trade fact, computed from the landed snapshots."""
    ticker_prices = fundamentals.where("ticker IS NOT NULL").select(
        *TICKER_DAY_KEY, *ARRIVAL_ORDER, "cotacao"
    )
    first_prices = first_per_key(ticker_prices, TICKER_DAY_KEY, ARRIVAL_ORDER).drop(
        *ARRIVAL_ORDER
    )
    prices = with_quote_fallback(first_prices, quotes, ARRIVAL_ORDER).select(
        "ticker", col("day").alias("data_movimentacao"), col("cotacao").cast("float")
    )
    return with_trade_value(
        salted_lookup(
            trades, prices, ["ticker", "data_movimentacao"], salt_by=trade_key
        )
    )


def build_conformed_trade_keys(
    trades: DataFrame, retained_quotes: DataFrame, users: DataFrame
) -> DataFrame:
    """Resolve each trade's foreign keys to the asset, user and type dimensions.

    In the trade fact, `acao_id` references a quote, `usuario_id` references a sheet, and the type
    key is null if any type column is null. `users` must contain only valid users, and
    `retained_quotes` must already have first-write-wins applied.
    """
    asset_dim, user_dim, type_dim = run_concurrently(
        trades.sparkSession,
        lambda: build_dimension(retained_quotes, ASSET_COLUMNS).withColumnRenamed(
            "id", "asset_key"
        ),
        lambda: build_dimension(users, USER_COLUMNS).withColumnRenamed(
            "id", "user_key"
        ),
        lambda: build_dimension(trades, TRADE_TYPE_COLUMNS),
    )
    # The retained quotes for a ticker and day come from one file, so `line_id` alone orders them.
    keyed_quotes = lookup(retained_quotes, asset_dim, ASSET_COLUMNS, null_safe=True)
    first_asset_key = min_by("asset_key", "line_id").alias("asset_key")
    asset_keys = keyed_quotes.groupBy(*TICKER_DAY_KEY).agg(first_asset_key)
    keyed_users = lookup(users, user_dim, USER_COLUMNS, null_safe=True)
    user_keys = keyed_users.select(col("id").alias("usuario_id"), "user_key")

    dated_df = dated_trades(trades)
    keyed_df = with_type_key(dated_df, type_dim, null_safe=True)
    for lookup_df, keys in ((asset_keys, TICKER_DAY_KEY), (user_keys, ["usuario_id"])):
        keyed_df = salted_lookup(
            keyed_df, lookup_df, keys, salt_by=["line_id"], sized_like=dated_df
        )
    return keyed_df.select(
        "line_id", "asset_key", "user_key", col("tipo_id").alias("tipo_key")
    )
