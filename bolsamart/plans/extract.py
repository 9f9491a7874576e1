"""Extraction jobs that ingest HTML pages, quote payloads and user sheets into bronze."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bolsamart.sources.inputs import Inputs
from bolsamart.sources.sheets import filter_listed_sheets
from bolsamart.warehouse import bronze, changes
from bolsamart.warehouse.layout import Warehouse
from bolsamart.warehouse.ledgers import LedgerStore

# Use a fixed date rather than today's so that jobs called without one are deterministic.
DEFAULT_RUN_DATE = date(2025, 3, 31)


def extract_fundamentals_pages(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest the latest valid HTML fetch for each day and page, partitioned by day.

    Columns are matched by normalised header, so pages with reordered or extra columns still load.
    Numbers become doubles, percentages stay strings for silver to parse, and unparseable cells
    become null. Fetches that failed or contain no table are written to a report.
    """
    warehouse = Warehouse.at(spark, root)
    bronze.land_pages(warehouse, Inputs(spark, data_dir).pages)
    return warehouse.bronze("fundamentals").read().drop("run_no")


def extract_quote_payloads(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest quotes from the latest valid JSON fetch for each day and page, partitioned by day.

    Each element of the `stocks` array becomes a row. A field of the wrong JSON type becomes null
    without affecting the others. Fetches that failed, are truncated or lack the array are reported.
    """
    warehouse = Warehouse.at(spark, root)
    bronze.land_payloads(warehouse, Inputs(spark, data_dir).payloads)
    return warehouse.bronze("quotes").read().drop("run_no")


def extract_workbook_trades(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    root: str | None = None,
) -> DataFrame:
    """Ingest the user list and each listed user's sheet, with one directory per user.

    Returns one row per trade line across all users; data for users with no new sheet is unchanged.
    Strings are kept as entered. Unparseable dates and quantities become null and are reported so
    that the user can fix them.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.at(spark, root)
    users = bronze.land_users(warehouse, inputs.users, run_date)
    bronze.land_sheets(warehouse, filter_listed_sheets(inputs.sheets, users), run_date)
    return bronze.sheet_trades(warehouse, in_bulk=True)


def upsert_user_trade_files(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    root: str | None = None,
) -> DataFrame:
    """Load all landed ledgers, then overwrite the ledger of each user with a newly saved sheet.

    A sheet is a full snapshot, so a header-only sheet clears the user's trades. Users with no new
    sheet keep their trades, whether listed or not. Returns all stored trades after the upsert.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.at(spark, root)
    ledger_store = LedgerStore(warehouse)
    ledger_store.take_in_landed(inputs.trades)
    bronze.land_sheets(
        warehouse, filter_listed_sheets(inputs.sheets, inputs.users), run_date
    )
    return ledger_store.lines().drop("line_id")


def ledger_change_feed(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    root: str | None = None,
) -> DataFrame:
    """Log the trade lines that each newly saved sheet adds to or removes from its user's ledger.

    A sheet overwrites the whole ledger, so without this log edits to past trades would go
    unnoticed. Writes one row per entry whose line count changed, stored under `run_date`.
    """
    inputs = Inputs(spark, data_dir)
    diff = changes.diff_ledgers(
        inputs.trades, filter_listed_sheets(inputs.sheets, inputs.users)
    )
    return changes.log_changes(Warehouse.at(spark, root), diff, run_date)
