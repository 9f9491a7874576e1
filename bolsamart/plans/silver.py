"""Entry points for loading and incrementally updating each of the five silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bolsamart.operators.days import broadcast_daily, get_distinct_days
from bolsamart.session import run_concurrently
from bolsamart.sources.inputs import Inputs
from bolsamart.storage.folders import write_folder
from bolsamart.warehouse import calendar, silver
from bolsamart.warehouse.corrections import corrected_quotes_table, upsert_corrections
from bolsamart.warehouse.layout import Warehouse
from bolsamart.warehouse.snapshots import count_lines_per_file, normalize_landed_lines


def silver_calendar(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the calendar with every date from 2010 through the first run day, plus later run days.

    Fact tables look up their date key here. Later days without a run are missing until
    `calendar_gap_fill` backfills them. IDs never change once assigned.
    """
    inputs = Inputs(spark, data_dir)
    table = Warehouse.at(spark, root).silver("tempo")
    calendar.extend_calendar(
        table, get_distinct_days(inputs.fundamentals, inputs.quotes)
    )
    return table.read()


def silver_users(
    spark: SparkSession, data_dir: str, strict: bool = False, root: str | None = None
) -> DataFrame:
    """Load users with a unique ID and email. Quarantine the rest, or fail if `strict`.

    All conflicting rows are quarantined because there is no way to tell which is correct. Emails
    are compared exactly, and null emails are exempt from the uniqueness check.
    """
    warehouse = Warehouse.at(spark, root)
    silver.load_users(warehouse, Inputs(spark, data_dir).users, strict)
    return warehouse.silver("usuarios").read()


def silver_trades(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load all users' trades unchanged, assigning sequential IDs from 1 in source order.

    No rows are cleaned or dropped, so the trade fact table can account for every line entered.
    """
    warehouse = Warehouse.at(spark, root)
    silver.load_trades(warehouse, Inputs(spark, data_dir).trades)
    return warehouse.silver("negociacoes").read()


def _load_snapshot_history(
    snapshots: DataFrame, source: str, strict: bool, root: str | None
) -> DataFrame:
    warehouse = Warehouse.at(snapshots.sparkSession, root)
    silver.load_snapshots(warehouse, source, normalize_landed_lines(snapshots), strict)
    return warehouse.silver(source).read()


def silver_quotes(
    spark: SparkSession, data_dir: str, strict: bool = False, root: str | None = None
) -> DataFrame:
    """Load the quote history, keeping rows from the first file that contains each ticker and day.

    A rerun only adds tickers that earlier runs on the same day missed. Duplicates within a file
    and rows with a null ticker are retained. IDs are assigned in day, run and line order.
    """
    return _load_snapshot_history(
        Inputs(spark, data_dir).quotes, "quotes", strict, root
    )


def silver_fundamentals(
    spark: SparkSession, data_dir: str, strict: bool = False, root: str | None = None
) -> DataFrame:
    """Load the fundamentals history, conforming column names and parsing percentages to fractions.

    Deduplication and ID assignment match `silver_quotes`. Metrics are 32-bit floats. An
    unparseable percentage is stored as null and reported, or fails the load if `strict`.
    """
    return _load_snapshot_history(
        Inputs(spark, data_dir).fundamentals, "fundamentals", strict, root
    )


def daily_snapshot_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the latest quote file to a history of all other files and return the new rows.

    This is the daily incremental load. It reads only that file and the matching day partition, so
    its cost does not grow with the size of the history. New IDs continue from the stored maximum.
    """
    warehouse = Warehouse.temporary(spark)
    history = warehouse.silver("quotes")
    landing_path = f"{warehouse.root}/bronze/landed_quotes"
    quotes = normalize_landed_lines(Inputs(spark, data_dir).quotes)
    latest_file = max(count_lines_per_file(quotes), default=None)
    if latest_file is None:
        return history.read()
    is_latest = (col("day") == latest_file.day) & (col("run_no") == latest_file.run_no)
    run_concurrently(
        spark,
        lambda: write_folder(
            quotes.hint("rebalance", "day"), landing_path, ["day", "run_no"]
        ),
        lambda: silver.load_snapshots(warehouse, "quotes", quotes.where(~is_latest)),
    )
    stored_max_id = history.receipt().max_id
    reader = spark.read.schema(quotes.schema).option("basePath", landing_path)
    batch = reader.parquet(
        f"{landing_path}/day={latest_file.day}/run_no={latest_file.run_no}"
    )
    silver.load_snapshots(warehouse, "quotes", batch)
    return history.read_partitions([latest_file.day]).where(col("id") > stored_max_id)


def calendar_gap_fill(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Backfill missing dates and return the calendar with an `added` flag and daily trade counts.

    Trades on weekends and missed days have no date key until this backfill runs. New IDs continue
    from the stored maximum, so existing keys remain valid.
    """
    inputs = Inputs(spark, data_dir)
    table = Warehouse.at(spark, root).silver("tempo")
    calendar.extend_calendar(
        table, get_distinct_days(inputs.fundamentals, inputs.quotes)
    )
    stored_max_id = table.receipt().max_id
    calendar.fill_gaps(table)
    trade_counts = (
        inputs.trades.groupBy("data_movimentacao").count().toDF("data", "trades")
    )
    return (
        table.read()
        .join(broadcast_daily(trade_counts), "data", "left")
        .select("id", "data", (col("id") > stored_max_id).alias("added"), "trades")
        .fillna({"trades": 0})
    )


def quote_corrections_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert same-day reruns over the initial runs and return one quote per ticker and day.

    Intended for consumers that treat reruns as corrections. The latest record replaces the whole
    row, including nulls, and only days with a rerun are rewritten.
    """
    quotes = Inputs(spark, data_dir).quotes
    history = corrected_quotes_table(Warehouse.at(spark, root))
    upsert_corrections(history, quotes.where("run_no <= 1"))
    upsert_corrections(history, quotes.where("run_no > 1"))
    return history.read().drop("line_id")
