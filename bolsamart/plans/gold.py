"""Jobs that build individual dimension and fact tables.

The six fully rebuilt star schema tables reference each other's keys, so they are built individually
only in a temporary warehouse. `plans.runs` rebuilds them together in a persistent warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from bolsamart.functions.screen import VALUE_SCREEN, Screen
from bolsamart.operators.days import get_distinct_days, get_latest_day
from bolsamart.plans.runs import transform_warehouse
from bolsamart.sources.inputs import Inputs
from bolsamart.sources.views import daily_quotes
from bolsamart.warehouse import dimensions, facts, gold
from bolsamart.warehouse.calendar import extend_calendar, extend_date_dimension
from bolsamart.warehouse.dimensions import (
    ASSET_COLUMNS,
    ASSET_ATTRIBUTES,
    TRADE_TYPE_COLUMNS,
    USER_COLUMNS,
    build_dimension,
)
from bolsamart.warehouse.layout import Warehouse
from bolsamart.warehouse.shortcuts import (
    RetainedSnapshots,
    build_indicator_fact,
    build_trade_star,
)
from bolsamart.warehouse.snapshots import select_first_writes, normalize_landed_lines
from bolsamart.warehouse.users import filter_valid_users

QUARTERLY_TRADING_BY_ASSET_TYPE = """
    SELECT ano, trimestre, tipo_ativo,
           count(*) AS trades,
           count(DISTINCT usuario_id) AS users,
           count(DISTINCT ticker) AS tickers,
           coalesce(sum(quantidade), 0) AS net_quantity
    FROM fact_negociacoes
    JOIN dim_tempo ON dim_tempo.id = tempo_id
    JOIN dim_tipo ON dim_tipo.id = tipo_id
    GROUP BY ano, trimestre, tipo_ativo"""


def gold_dim_date(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the date dimension with year, month, ISO week, quarter and semester.

    `semana` follows ISO 8601 while `ano` is the calendar year, so 1 January can fall in week 53.
    With `root`, only dates missing from the stored calendar and dimension are appended.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.at(spark, root)
    calendar = warehouse.silver("tempo")
    dim_date = warehouse.gold("dim_tempo")
    extend_calendar(calendar, get_distinct_days(inputs.fundamentals, inputs.quotes))
    extend_date_dimension(dim_date, calendar.read())
    return dim_date.read()


def gold_dim_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the asset dimension from each distinct quoted ticker, name, logo, sector and type.

    A ticker has one row per attribute combination. IDs are ordered by those five columns, nulls
    last, so they shift when a member is added; `dim_assets_stable_keys` avoids this.
    """
    quotes = select_first_writes(normalize_landed_lines(Inputs(spark, data_dir).quotes))
    return gold.rebuild(
        Warehouse.temporary(spark), "dim_acoes", build_dimension(quotes, ASSET_COLUMNS)
    )


def gold_dim_trade_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trade type dimension from each distinct asset type, share class and side entered.

    Spellings are not normalised, and combinations with nulls are included. IDs are ordered by the
    three columns.
    """
    trades = Inputs(spark, data_dir).trades
    return gold.rebuild(
        Warehouse.temporary(spark),
        "dim_tipo",
        build_dimension(trades, TRADE_TYPE_COLUMNS),
    )


def gold_dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user dimension from the distinct name and email pairs of valid users.

    IDs are surrogate keys ordered by name and email, not the IDs from the user list. Users with the
    same name and no email share a row.
    """
    users = filter_valid_users(Inputs(spark, data_dir).users)
    return gold.rebuild(
        Warehouse.temporary(spark), "dim_usuarios", build_dimension(users, USER_COLUMNS)
    )


def gold_fact_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily indicator fact, falling back to the quoted close when the price is missing.

    There is exactly one row per silver fundamentals row, with the same ID. If a ticker has several
    quotes on one day, the first is used and the duplicate is reported.
    """
    warehouse = Warehouse.temporary(spark)
    build_indicator_fact(Inputs(spark, data_dir), warehouse)
    return warehouse.gold("fact_indicadores").read()


def screen_filter(
    spark: SparkSession, data_dir: str, screen: Screen = VALUE_SCREEN
) -> DataFrame:
    """Return all indicator fact rows that pass a screen, without deduplicating unchanged states."""
    return facts.apply_screen(
        RetainedSnapshots.of(Inputs(spark, data_dir)).indicators(), screen
    )


def gold_fact_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the opportunity fact: the first day of each distinct state passing the value screen.

    The screen selects liquid, profitable, growing stocks priced below book value; see
    `VALUE_SCREEN` for the thresholds. A state is the ticker plus the six returned metrics, so a run
    that repeats the previous day's values adds no opportunity.
    """
    opportunities = facts.find_opportunities(
        RetainedSnapshots.of(Inputs(spark, data_dir)).indicators()
    )
    return gold.rebuild(Warehouse.temporary(spark), "fact_oportunidades", opportunities)


def gold_fact_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trade fact with signed quantities, keys and values from same-day indicators.

    There is exactly one row per trade line. A sale has a negative `quantidade`, while `valor_total`
    keeps the sign as entered. Metrics are null if the ticker has no fundamentals on the trade date;
    `trades_asof_priced` falls back to earlier prices.
    """
    warehouse = Warehouse.temporary(spark)
    build_trade_star(Inputs(spark, data_dir), warehouse)
    return warehouse.gold("fact_negociacoes").read()


def adhoc_star_query(
    spark: SparkSession,
    data_dir: str,
    question: str = QUARTERLY_TRADING_BY_ASSET_TYPE,
    root: str | None = None,
) -> DataFrame:
    """Run a SQL query against the stored `fact_negociacoes`, `dim_tempo` and `dim_tipo`.

    The default query aggregates trading by quarter and asset type. With `root`, the query may
    reference any table in that warehouse; the tables are built only if they do not exist yet.
    """
    warehouse = Warehouse.at(spark, root)
    if not root:
        build_trade_star(Inputs(spark, data_dir), warehouse)
    elif not warehouse.gold("fact_negociacoes").receipt().version:
        transform_warehouse(spark, data_dir, root=root)
    return warehouse.sql(question)


def dim_assets_stable_keys(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert earlier days, then the latest day, into an asset dimension with stable surrogate keys.

    Intended for consumers that store the keys. Keys are assigned in order of first appearance, and
    each member records its first-seen and last-seen dates.
    """
    raw_quotes = Inputs(spark, data_dir).quotes
    quotes = select_first_writes(normalize_landed_lines(raw_quotes))
    latest_day = lit(get_latest_day(raw_quotes))
    table = dimensions.stable_assets_table(Warehouse.at(spark, root))
    dimensions.upsert_members(
        table, quotes.where(col("day") < latest_day), ASSET_COLUMNS
    )
    dimensions.upsert_members(
        table, quotes.where(col("day") == latest_day), ASSET_COLUMNS
    )
    return table.read()


def dim_assets_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each ticker's name, logo, sector and type.

    Supports point-in-time reporting. `valid_to` is exclusive, and null for the current version.
    Reverting to earlier values starts a new version.
    """
    daily_attributes = daily_quotes(Inputs(spark, data_dir).quotes, *ASSET_ATTRIBUTES)
    table = dimensions.asset_versions_table(Warehouse.at(spark, root))
    table.replace(
        dimensions.build_scd2_versions(daily_attributes, "ticker", ASSET_ATTRIBUTES)
    )
    return table.read()


def fact_trades_conformed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each trade's foreign keys to the asset, user and trade type dimensions.

    The trade fact's own `acao_id` and `usuario_id` do not reference those dimensions. Here the
    asset is the one quoted on the trade date, and the trade type lookup is null-safe.
    """
    inputs = Inputs(spark, data_dir)
    quotes = select_first_writes(normalize_landed_lines(inputs.quotes))
    return facts.build_conformed_trade_keys(
        inputs.trades, quotes, filter_valid_users(inputs.users)
    )
