"""Build the gold star schema from silver and export it for reporting tools."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from bolsamart import filesystem
from bolsamart.functions.screen import VALUE_SCREEN, Screen
from bolsamart.schemas import GOLD_SCHEMAS
from bolsamart.session import run_concurrently
from bolsamart.storage.folders import write_folder
from bolsamart.warehouse import facts
from bolsamart.warehouse.calendar import extend_date_dimension
from bolsamart.warehouse.dimensions import (
    ASSET_COLUMNS,
    TRADE_TYPE_COLUMNS,
    USER_COLUMNS,
    build_dimension,
)
from bolsamart.warehouse.layout import Warehouse
from bolsamart.warehouse.snapshots import repeated_snapshots


def rebuild(warehouse: Warehouse, name: str, rows: DataFrame) -> DataFrame:
    """Validate the primary key of `rows`, overwrite a gold table with them, and read it back."""
    table = warehouse.gold(name)
    table.replace(rows)
    return table.read()


def report_duplicate_snapshots(
    warehouse: Warehouse, fundamentals: DataFrame, quotes: DataFrame
) -> None:
    """Report each ticker and day with multiple retained rows. Fact lookups use the first row."""
    duplicates = repeated_snapshots(
        facts.with_day_column(fundamentals), facts.with_day_column(quotes)
    )
    warehouse.report("repeated_snapshots", duplicates)


def refresh_indicators(warehouse: Warehouse) -> DataFrame:
    """Return the indicator fact, rebuilding it if any silver source version has changed."""
    table = warehouse.gold("fact_indicadores")
    sources = [warehouse.silver(name) for name in ("fundamentals", "quotes", "tempo")]
    versions = [source.receipt().version for source in sources]
    if table.receipt().notes.get("built_from") != versions:
        source_dfs = run_concurrently(
            warehouse.spark, *(source.read for source in sources)
        )
        table.replace(facts.indicators(*source_dfs), built_from=versions)
    return table.read()


def build_gold(warehouse: Warehouse, screen: Screen = VALUE_SCREEN) -> None:
    """Extend the date dimension and rebuild the other six gold tables from the silver tables."""
    spark = warehouse.spark
    rebuild_table = partial(rebuild, warehouse)
    table_names = ("tempo", "usuarios", "negociacoes", "quotes", "fundamentals")
    calendar, users, trades, quotes, fundamentals = run_concurrently(
        spark, *(warehouse.silver(name).read for name in table_names)
    )

    def build_facts() -> None:
        indicators, trade_types = run_concurrently(
            spark,
            lambda: refresh_indicators(warehouse),
            lambda: rebuild_table(
                "dim_tipo", build_dimension(trades, TRADE_TYPE_COLUMNS)
            ),
        )
        trade_facts = facts.build_trade_facts(trades, indicators, calendar, trade_types)
        run_concurrently(
            spark,
            lambda: rebuild_table("fact_negociacoes", trade_facts),
            lambda: rebuild_table(
                "fact_oportunidades", facts.find_opportunities(indicators, screen)
            ),
        )

    run_concurrently(
        spark,
        build_facts,
        lambda: extend_date_dimension(warehouse.gold("dim_tempo"), calendar),
        lambda: rebuild_table("dim_acoes", build_dimension(quotes, ASSET_COLUMNS)),
        lambda: rebuild_table("dim_usuarios", build_dimension(users, USER_COLUMNS)),
        lambda: report_duplicate_snapshots(warehouse, fundamentals, quotes),
    )


def export(rows: DataFrame, path: str) -> DataFrame:
    """Write rows to a plain Parquet directory and read them back.

    Overwrites a previous export. Raises `FileExistsError` if the directory contains anything else.
    """
    spark = rows.sparkSession
    entries = filesystem.list_directory(spark, path)
    unexpected_entries = [
        name for name in entries if not name.startswith(("part-", "_", "."))
    ]
    if unexpected_entries:
        raise FileExistsError(
            f"{path} is not an earlier export: it holds {unexpected_entries[0]}"
        )
    write_folder(rows, path)
    return spark.read.parquet(path)


def export_gold(warehouse: Warehouse, export_dir: str) -> dict[str, DataFrame]:
    """Export each gold table to `<export_dir>/<table>`."""
    tasks = (
        partial(export, warehouse.gold(name).read(), f"{export_dir}/{name}")
        for name in GOLD_SCHEMAS
    )
    return dict(zip(GOLD_SCHEMAS, run_concurrently(warehouse.spark, *tasks)))
