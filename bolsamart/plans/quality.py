"""Data quality reports on the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bolsamart.operators.constraints import raise_on_violations
from bolsamart.quality import drift, feeds, ledgers, lookups
from bolsamart.session import run_concurrently
from bolsamart.sources.inputs import Inputs
from bolsamart.warehouse.cells import find_invalid_cells
from bolsamart.warehouse.snapshots import select_first_writes, normalize_landed_lines
from bolsamart.warehouse.users import find_key_violations


def user_key_violations(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report null or duplicate user IDs and duplicate emails. With `strict`, raise if any exist.

    These values cause `silver_users` to quarantine rows. Returns one row per rule and value, for
    the maintainer of the user list to fix.
    """
    violations = find_key_violations(Inputs(spark, data_dir).users)
    if strict:
        raise_on_violations(violations, "the user list breaks its keys")
    return violations


def cast_reject_report(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report unparseable percentages and 32-bit volume overflow. With `strict`, raise if any exist.

    Silver tolerates both, but a strictly typed consumer would fail on them. Returns one row per
    cell, including reruns, with the raw value.
    """
    inputs = Inputs(spark, data_dir)
    invalid_percentages = find_invalid_cells(inputs.fundamentals, "fundamentals")
    invalid_cells = invalid_percentages.union(
        find_invalid_cells(inputs.quotes, "quotes")
    )
    if strict:
        raise_on_violations(
            invalid_cells, "the snapshots hold values that do not fit their type"
        )
    return invalid_cells


def join_fanout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate tickers within a daily file and the extra fact rows a join would produce.

    The fact tables avoid this fan-out by keeping the first row. Joining the silver tables directly
    produces the extra rows counted here.
    """
    inputs = Inputs(spark, data_dir)
    fundamentals, quotes = run_concurrently(
        spark,
        lambda: select_first_writes(normalize_landed_lines(inputs.fundamentals)),
        lambda: select_first_writes(normalize_landed_lines(inputs.quotes)),
    )
    return lookups.measure_join_fanout(fundamentals, quotes, inputs.trades)


def reference_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unmatched rows in each of the fact tables' user, date, asset and snapshot lookups.

    Unmatched rows silently get null keys or metrics. Rows with a null in the join key are counted
    separately from those whose non-null key has no match.
    """
    inputs = Inputs(spark, data_dir)
    return lookups.count_failed_lookups(
        inputs.trades, inputs.users, inputs.fundamentals, inputs.quotes
    )


def load_high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows landed, appended and skipped per file, with silver's max ID before and after.

    Reconciles the landing zone with both history tables and traces each ID to its source file.
    """
    inputs = Inputs(spark, data_dir)
    return feeds.compute_high_water_marks(inputs.fundamentals, inputs.quotes)


def page_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, unexpected and duplicate headers for each fetched page.

    A renamed column would otherwise silently load as nulls. Superseded fetches are checked too.
    Pages with the expected headers, in any order, produce no row.
    """
    return drift.detect_header_drift(Inputs(spark, data_dir).pages)


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in each day's quote payloads.

    A field whose name or type changes would otherwise silently load as nulls. Only the top-level
    fields of each quote are profiled, and a missing field is not counted as null.
    """
    return drift.profile_payload_fields(Inputs(spark, data_dir).payloads)


def rerun_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find same-day reruns whose fundamentals differ from those stored in silver.

    The first write wins, so these corrections never reach gold. Each row compares the stored record
    with the latest one and lists the columns that differ.
    """
    return feeds.find_rerun_conflicts(Inputs(spark, data_dir).fundamentals)


def price_source_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a ticker's price differs between the two feeds by more than one percent.

    The fact tables use both prices, so a large gap suggests a bad close or an unadjusted split.
    Prices are compared in whole cents, relative to the close.
    """
    inputs = Inputs(spark, data_dir)
    return feeds.find_price_mismatches(inputs.fundamentals, inputs.quotes)


def snapshot_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in each ticker's quote coverage and the trades that fall within them.

    Those trades have no fallback price. Only days with a pipeline run between two quotes of the
    ticker are counted, so weekends and delistings are not gaps.
    """
    inputs = Inputs(spark, data_dir)
    return feeds.find_coverage_gaps(inputs.quotes, inputs.fundamentals, inputs.trades)


def repeated_trade_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trade lines that are likely duplicate entries.

    The load does not deduplicate, so these inflate positions. Duplicates match on user, date,
    quantity, ticker and side, ignoring case and surrounding whitespace. The first occurrence is not
    reported.
    """
    return ledgers.find_duplicate_entries(Inputs(spark, data_dir).trades)


def oversold_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find positions in which a user's cumulative sales exceeded their purchases on any date.

    This usually means a purchase is missing from the sheet. Balances are computed at end of day, so
    the order of trades within a day does not matter.
    """
    return ledgers.find_oversold_positions(Inputs(spark, data_dir).trades)
