"""Bronze ingestion of pages, quote payloads and sheets as typed but otherwise unchanged Parquet."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, shiftrightunsigned, xxhash64

from bolsamart.operators.conform import conform_to_schema
from bolsamart.operators.days import lookup_by_day
from bolsamart.schemas import BRONZE_SCHEMAS
from bolsamart.scratch import short_lived_copies
from bolsamart.session import run_concurrently
from bolsamart.sources import fetches
from bolsamart.sources.pages import parse_pages
from bolsamart.sources.payloads import parse_payloads
from bolsamart.sources.sheets import (
    parse_sheet_lines,
    cast_trade_fields,
    find_unparseable_cells,
)
from bolsamart.storage.folders import read_folder, write_folder
from bolsamart.storage.receipts import WriteManifest
from bolsamart.warehouse.layout import Warehouse
from bolsamart.warehouse.ledgers import HEADER_ROW, LedgerStore, drop_header_rows


def with_extracted_date(df: DataFrame, run_date: date) -> DataFrame:
    """Add `run_date` as `extracted_date`. No job reads the clock, so runs can span midnight."""
    return df.withColumn("extracted_date", lit(run_date))


def get_landed_days(warehouse: Warehouse, source: str) -> dict[date, int]:
    """Return a mapping from each day with landed rows to the `run_no` of its current file."""
    metadata = warehouse.bronze(source).receipts.latest().notes
    return {
        date.fromisoformat(day): run_no
        for day, (run_no, has_rows) in metadata.items()
        if has_rows
    }


def _land_fetches(
    warehouse: Warehouse,
    source: str,
    fetches_df: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
) -> None:
    """Parse and overwrite only the days whose fetches have changed since the last extraction.

    A day's `run_no` is a checksum of its fetch ids, so a late fetch is detected whatever its id.
    """
    spark = warehouse.spark
    bronze_table = warehouse.bronze(source)
    checksum = shiftrightunsigned(bit_xor(xxhash64("fetch_id")), 1)
    manifest = bronze_table.receipts.latest()
    checksums = fetches_df.groupBy("day").agg(checksum).collect()
    previous_runs = {
        date.fromisoformat(day): run_no for day, (run_no, _) in manifest.notes.items()
    }
    new_runs = {
        day: run_no for day, run_no in checksums if previous_runs.get(day) != run_no
    }
    if not new_runs:
        return
    with short_lived_copies(spark) as materialize_temp:
        parsed_df = materialize_temp(
            parse(fetches_df.where(col("day").isin(*new_runs)))
        )
        latest_df = fetches.newest_usable(parsed_df).where("row_no IS NOT NULL")
        bronze_df = latest_df.withColumns(
            {"extracted_date": col("day"), "run_no": lookup_by_day(new_runs)}
        )
        has_rows_by_day, *_ = run_concurrently(
            spark,
            lambda: dict(
                fetches.get_latest_usable_fetches(parsed_df)
                .groupBy("day")
                .agg(F.max("has_records"))
                .collect()
            ),
            lambda: bronze_table.replace(bronze_df),
            lambda: warehouse.report(
                f"unusable_{source}_fetches", fetches.unusable(parsed_df)
            ),
        )
    for day, has_rows in has_rows_by_day.items():
        if not has_rows:
            bronze_table.empty(day)
    has_rows_by_day = (
        dict.fromkeys(get_landed_days(warehouse, source), True) | has_rows_by_day
    )
    updates = {
        str(day): [run_no, has_rows_by_day.get(day, False)]
        for day, run_no in new_runs.items()
    }
    bronze_table.receipts.publish(
        WriteManifest(manifest.version + 1, notes=manifest.notes | updates)
    )


def land_pages(warehouse: Warehouse, pages_df: DataFrame) -> None:
    """Ingest the days with new pages. `pages_df` must contain all fetches for its days."""
    _land_fetches(warehouse, "fundamentals", pages_df, parse_pages)


def land_payloads(warehouse: Warehouse, payloads_df: DataFrame) -> None:
    """Ingest the days with new quotes. `payloads_df` must contain all fetches for its days."""
    _land_fetches(warehouse, "quotes", payloads_df, parse_payloads)


def land_users(warehouse: Warehouse, users: DataFrame, run_date: date) -> DataFrame:
    """Overwrite the bronze user list and return it as stored."""
    path = f"{warehouse.root}/bronze/usuarios"
    write_folder(
        conform_to_schema(
            with_extracted_date(users, run_date), BRONZE_SCHEMAS["usuarios"]
        ),
        path,
    )
    return read_folder(warehouse.spark, path, BRONZE_SCHEMAS["usuarios"])


def land_sheets(warehouse: Warehouse, sheets: DataFrame, run_date: date) -> None:
    """Overwrite each user's partition and stored ledger with their sheet, even if it is empty.

    The partitions serve single-user queries. The ledger store saves a run from scanning them all.
    """
    headers_df = sheets.select("usuario_id", lit(HEADER_ROW).alias("row_no"))
    with short_lived_copies(warehouse.spark) as materialize_temp:
        lines_df = materialize_temp(
            parse_sheet_lines(sheets).unionByName(headers_df, allowMissingColumns=True)
        )
        ledgers_df = with_extracted_date(cast_trade_fields(lines_df), run_date)
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.sheets.replace(ledgers_df),
            lambda: LedgerStore(warehouse).take_in_sheets(ledgers_df),
            lambda: warehouse.report(
                "unreadable_sheet_cells", find_unparseable_cells(lines_df)
            ),
        )


def sheet_trades(warehouse: Warehouse, in_bulk: bool = False) -> DataFrame:
    """Read the trade rows from all per-user partitions.

    Filtering by user prunes the other users' files. `in_bulk` scans every file, but much faster.
    """
    sheets = warehouse.sheets
    return drop_header_rows(sheets.read_all() if in_bulk else sheets.read())
