"""End-to-end pipeline runs, from raw or landed inputs to stored and exported tables."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, zeroifnull

from bolsamart.operators.constraints import summarize_key
from bolsamart.operators.days import broadcast_daily, get_distinct_days, get_latest_day
from bolsamart.plans.extract import DEFAULT_RUN_DATE
from bolsamart.session import run_concurrently
from bolsamart.sources.inputs import Inputs
from bolsamart.warehouse import bronze, facts, gold, market, shortcuts, silver
from bolsamart.warehouse.erasure import UserErasure
from bolsamart.warehouse.layout import SNAPSHOT_SOURCES, Warehouse
from bolsamart.warehouse.ledgers import LedgerStore
from bolsamart.warehouse.runs import Run
from bolsamart.warehouse.snapshots import PendingLoad, normalize_landed_lines

_LANDED_INPUTS = ("bronze_fundamentals", "bronze_quotes")
_FETCH_INPUTS = ("fundamentals_pages", "quote_payloads")


def _create_run(
    inputs: Inputs, input_names: Iterable[str], run_date: date | None, root: str | None
) -> Run:
    """Create a pipeline run that writes to `root`, or to a temporary warehouse if none is given.

    `run_date` defaults to the latest day across the `input_names` tables and earlier extractions.
    """
    warehouse = Warehouse.at(inputs.spark, root)
    if not run_date:
        days = [
            day
            for source in SNAPSHOT_SOURCES
            for day in bronze.get_landed_days(warehouse, source)
        ]
        days.append(get_latest_day(get_distinct_days(*map(inputs.read, input_names))))
        run_date = max(filter(None, days), default=DEFAULT_RUN_DATE)
    return Run(inputs, warehouse, run_date)


def _union_all(summaries: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, summaries)


def _size() -> list[Column]:
    return [count("*").alias("row_count"), zeroifnull(F.max("id")).alias("max_id")]


def transform_warehouse(
    spark: SparkSession,
    data_dir: str,
    run_date: date | None = None,
    root: str | None = None,
) -> DataFrame:
    """Build all silver and gold tables from landed files and return their row counts and max IDs.

    Files landed after `run_date` are deferred; by default all files are loaded. With `root`, the
    warehouse is persistent: output that the extraction jobs wrote there is loaded too, and
    subsequent calls load incrementally.
    """
    run = _create_run(Inputs(spark, data_dir), _LANDED_INPUTS, run_date, root)
    run.transform()
    return _union_all(
        table.read().select(
            lit(layer).alias("layer"), lit(name).alias("table_name"), *_size()
        )
        for (layer, name), table in run.warehouse.tables().items()
    )


def export_gold_tables(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Build the gold tables, export them to `folder`, and return a summary of the exported files.

    The export is plain Parquet, one directory per table, for tools that do not use this library. It
    overwrites the previous export. The returned statistics are computed from the exported files.
    """
    run = _create_run(Inputs(spark, data_dir), _LANDED_INPUTS, run_date=None, root=root)
    run.transform()
    exported_tables = gold.export_gold(
        run.warehouse, folder or f"{run.warehouse.root}/export"
    )
    return _union_all(
        summarize_key(df, "id").select(
            lit(name).alias("table_name"),
            "row_count",
            col("distinct_keys").alias("distinct_ids"),
            lit(",".join(df.columns)).alias("column_names"),
        )
        for name, df in exported_tables.items()
    )


def daily_run(
    spark: SparkSession,
    data_dir: str,
    run_date: date | None = None,
    root: str | None = None,
) -> DataFrame:
    """Run the full pipeline and return each exported table's row count and max ID.

    This is the main job: it extracts, loads the new data after the landed history, rebuilds gold
    and exports. A day's fetches are treated as an additional file for that day, so existing rows
    take precedence. Backfilling several days at once gives the same tables as running day by day.
    """
    run = _create_run(
        Inputs(spark, data_dir), _LANDED_INPUTS + _FETCH_INPUTS, run_date, root
    )
    exported_tables = run.extract_transform_export(f"{run.warehouse.root}/export")
    return _union_all(
        df.select(lit(name).alias("table_name"), *_size())
        for name, df in exported_tables.items()
    )


def refresh_market(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Incrementally refresh the indicator fact from fetched data only, between daily runs.

    Only days with new fetches are parsed, and only their files are loaded. If there are none, no
    table changes. Trades and users are handled by the daily run.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.at(spark, root)
    market.extract_fetches(warehouse, inputs.pages, inputs.payloads)
    market.transform_fetches(warehouse)
    return warehouse.gold("fact_indicadores").read()


def erase_departed_users(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Delete trades of users no longer in the user list from bronze, silver, gold and the export.

    Missing stores are populated first. Returns an audit of the rows per store and user, before and
    after deletion. See `UserErasure.erase` for how old table versions are handled.
    """
    run = _create_run(Inputs(spark, data_dir), _LANDED_INPUTS, run_date=None, root=root)
    inputs, warehouse = run.inputs, run.warehouse
    if not warehouse.gold("fact_negociacoes").receipt().version:
        run.transform()
    LedgerStore(warehouse).take_in_landed(inputs.trades)
    erasure = UserErasure(warehouse, inputs.users, f"{warehouse.root}/export")
    erasure.erase()
    return erasure.audit(inputs.trades)


def _simulate_partial_load(run: Run) -> None:
    """Simulate a crash that leaves the quotes committed and the fundamentals only staged."""
    history_table = run.warehouse.silver("fundamentals")
    pending_load = PendingLoad.of(
        history_table, "fundamentals", normalize_landed_lines(run.inputs.fundamentals)
    )
    run_concurrently(
        history_table.spark,
        lambda: silver.load_snapshots(
            run.warehouse, "quotes", normalize_landed_lines(run.inputs.quotes)
        ),
        lambda: history_table.stage(pending_load.new_rows()),
    )


def _summarize_daily_ids(name: str, df: DataFrame) -> DataFrame:
    return df.groupBy(
        lit(name).alias("table_name"), col("extracted_date").alias("day")
    ).agg(
        count("*").alias("row_count"),
        count_if(isnull("ticker")).alias("null_tickers"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    )


def daily_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test crash recovery: interrupt the latest day's load, restart, and return daily ID ranges.

    The restart relies only on committed table state. It must leave each day with one contiguous ID
    range, exactly as an uninterrupted run would.
    """
    run = _create_run(Inputs(spark, data_dir), _LANDED_INPUTS, run_date=None, root=None)
    replace(run, run_date=run.run_date - timedelta(days=1)).load_histories()
    _simulate_partial_load(run)
    run.load_histories()

    fundamentals, quotes, calendar = (
        run.warehouse.silver(name).read()
        for name in ("fundamentals", "quotes", "tempo")
    )
    indicators = facts.indicators(fundamentals, quotes, calendar)
    indicator_fact = gold.rebuild(run.warehouse, "fact_indicadores", indicators)
    indicators_with_date = indicator_fact.join(
        broadcast_daily(calendar.toDF("tempo_id", "extracted_date")), "tempo_id"
    )
    tables = {
        "fundamentals": fundamentals,
        "quotes": quotes,
        "fact_indicadores": indicators_with_date,
    }
    return _union_all(_summarize_daily_ids(name, df) for name, df in tables.items())


def pages_to_opportunities(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest, parse and screen the fetched pages and quote payloads, and export the opportunities.

    No history is required, which makes this useful for previewing new fetches. An opportunity is
    identified by the day, page and row on which its state first appears.
    """
    warehouse = Warehouse.at(spark, root)
    opportunities = shortcuts.screen_fetches(Inputs(spark, data_dir), warehouse)
    return gold.export(opportunities, f"{warehouse.root}/export/fetched_opportunities")


def workbook_to_priced_trades(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    root: str | None = None,
) -> DataFrame:
    """Ingest and parse the saved sheets, value their trades at same-day prices, and export them.

    This gives users feedback on a sheet without waiting for the daily run. Prices and signs follow
    the same rules as the trade fact.
    """
    warehouse = Warehouse.at(spark, root)
    priced_trades = shortcuts.price_sheets(Inputs(spark, data_dir), warehouse, run_date)
    return gold.export(priced_trades, f"{warehouse.root}/export/priced_sheet_trades")
