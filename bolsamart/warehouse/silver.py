"""Silver loads: incremental for snapshots and the calendar, full refresh for users and trades."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from bolsamart.operators.constraints import raise_on_violations
from bolsamart.operators.days import days_to_dataframe
from bolsamart.operators.numbering import with_dense_ids
from bolsamart.scratch import materialize
from bolsamart.session import run_concurrently
from bolsamart.warehouse.bronze import get_landed_days
from bolsamart.warehouse.calendar import extend_calendar
from bolsamart.warehouse.cells import find_invalid_cells
from bolsamart.warehouse.layout import SNAPSHOT_SOURCES, Warehouse
from bolsamart.warehouse.ledgers import LedgerStore
from bolsamart.warehouse.snapshots import (
    FETCHED,
    PendingLoad,
    SnapshotFile,
    normalize_fetched_lines,
    normalize_landed_lines,
    get_loaded_files,
)
from bolsamart.warehouse.users import find_key_violations, with_reject_reason


def load_snapshots(
    warehouse: Warehouse, source: str, lines: DataFrame, strict: bool = False
) -> None:
    """Append the 'quotes' or 'fundamentals' files not yet loaded into silver.

    Unparseable percentages are stored as nulls, and volumes exceeding 32 bits are stored intact.
    Both are reported, and with `strict` either one fails the load.
    """
    pending = PendingLoad.of(warehouse.silver(source), source, lines)
    if strict:
        error_message = f"the {source} hold values that do not fit their type"
        raise_on_violations(find_invalid_cells(pending.lines, source), error_message)

    def report_invalid_cells() -> None:
        if pending.files:
            warehouse.report(
                f"suspect_{source}_cells", find_invalid_cells(pending.lines, source)
            )

    run_concurrently(warehouse.spark, pending.append, report_invalid_cells)


def load_arrivals(
    warehouse: Warehouse,
    source: str,
    landed: DataFrame | None = None,
    is_due: Callable[[date], bool] = lambda day: True,
    strict: bool = False,
) -> None:
    """Load any `landed` rows, followed by the newly extracted days that satisfy `is_due`.

    No other bronze partitions are read.
    """
    loaded_files = get_loaded_files(warehouse.silver(source))
    files = (
        SnapshotFile(day, FETCHED, run_no)
        for day, run_no in get_landed_days(warehouse, source).items()
    )
    pending_days = [
        file.day for file in files if file not in loaded_files and is_due(file.day)
    ]
    lines = normalize_fetched_lines(warehouse.bronze(source).read_only(pending_days))
    if landed is not None:
        lines = normalize_landed_lines(landed).unionByName(lines)
    load_snapshots(warehouse, source, lines, strict)


def load_calendar(warehouse: Warehouse) -> None:
    """Extend the calendar with the days of the snapshot files loaded into silver."""
    history_tables = map(warehouse.silver, SNAPSHOT_SOURCES)
    days = {file.day for table in history_tables for file in get_loaded_files(table)}
    extend_calendar(warehouse.silver("tempo"), days_to_dataframe(warehouse.spark, days))


def load_users(warehouse: Warehouse, users: DataFrame, strict: bool = False) -> None:
    """Overwrite the user table with the valid rows and quarantine the rest with a reject reason.

    With `strict`, any violation fails the load and leaves the table unchanged.
    """
    if strict:
        raise_on_violations(find_key_violations(users), "the user list breaks its keys")
    validated_df = materialize(
        with_reject_reason(users.withColumnRenamed("day", "extracted_date"))
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.report(
            "rejected_users", validated_df.where("reason IS NOT NULL")
        ),
        lambda: warehouse.silver("usuarios").replace(
            validated_df.where("reason IS NULL")
        ),
    )


def assign_trade_ids(trades: DataFrame) -> DataFrame:
    """Assign sequential ids from 1 in `line_id` order, without filtering rows or changing values."""
    return with_dense_ids(
        trades.withColumnRenamed("day", "extracted_date"), ["line_id"]
    )


def load_trades(warehouse: Warehouse, landed: DataFrame) -> None:
    """Overwrite the trade table with each user's current ledger, from `landed` or a newer sheet.

    Ids are ordered by `line_id` until sheets have been ingested, and by user and row after that.
    """
    ledger_store = LedgerStore(warehouse)
    if ledger_store.exists:
        ledger_store.take_in_landed(landed)
    if ledger_store.has_sheets:
        trades = ledger_store.numbered_lines()
    else:
        trades = assign_trade_ids(
            materialize(ledger_store.lines()) if ledger_store.exists else landed
        )
    warehouse.silver("negociacoes").replace(trades)
