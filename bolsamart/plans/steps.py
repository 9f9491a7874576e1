"""Individual pipeline steps and their rejected records, for tracing values to their source."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from bolsamart.operators.constraints import find_primary_key_violations
from bolsamart.plans.extract import DEFAULT_RUN_DATE
from bolsamart.quality import texts
from bolsamart.sources import fetches
from bolsamart.sources.inputs import Inputs
from bolsamart.sources.pages import parse_pages
from bolsamart.sources.payloads import parse_payloads
from bolsamart.sources.sheets import (
    filter_listed_sheets,
    parse_sheet_lines,
    find_unparseable_cells,
)
from bolsamart.sources.views import TICKER_DAY_KEY
from bolsamart.warehouse import bronze, facts
from bolsamart.warehouse.dimensions import TRADE_TYPE_COLUMNS, build_dimension
from bolsamart.warehouse.layout import Warehouse
from bolsamart.warehouse.snapshots import select_first_writes, normalize_landed_lines
from bolsamart.warehouse.users import with_reject_reason


def scan_html_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cell text of all fetched tables, including columns that extraction drops."""
    return texts.extract_page_cells(Inputs(spark, data_dir).pages)


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct raw page header to its normalized column name."""
    return texts.profile_header_spellings(Inputs(spark, data_dir).pages)


def parse_locale_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report blank cells, unparseable cells and the value range per day and numeric page column."""
    return texts.profile_numeric_columns(Inputs(spark, data_dir).pages)


def percent_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct landed percentage string with its parsed fraction."""
    return texts.profile_percent_strings(Inputs(spark, data_dir).fundamentals)


def scan_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed quotes from all usable fetches, including superseded ones."""
    parsed = parse_payloads(Inputs(spark, data_dir).payloads)
    return parsed.where("row_no IS NOT NULL").drop("http_status", "problem")


def unusable_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fetches from either feed that failed or had an unusable response, with the reason."""
    inputs = Inputs(spark, data_dir)
    unusable_pages = fetches.unusable(parse_pages(inputs.pages))
    unusable_payloads = fetches.unusable(parse_payloads(inputs.payloads))
    return unusable_pages.select(lit("fundamentals").alias("source"), "*").union(
        unusable_payloads.select(lit("quotes"), "*")
    )


def scan_user_list(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the user list as landed in bronze: unvalidated and stamped with the run date."""
    return bronze.land_users(
        Warehouse.temporary(spark), Inputs(spark, data_dir).users, run_date
    )


def rejected_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user rows that the silver load quarantines, with the rules each one violates."""
    validated_users = with_reject_reason(Inputs(spark, data_dir).users.drop("day"))
    return validated_users.where("reason IS NOT NULL")


def unreadable_sheet_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unparseable dates and quantities in the saved sheets for users to correct."""
    inputs = Inputs(spark, data_dir)
    return find_unparseable_cells(
        parse_sheet_lines(filter_listed_sheets(inputs.sheets, inputs.users))
    )


def pk_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where ticker and day are no key of the quote history: the ticker is null or repeated."""
    quote_history = select_first_writes(
        normalize_landed_lines(Inputs(spark, data_dir).quotes)
    )
    return find_primary_key_violations(quote_history, TICKER_DAY_KEY)


def junk_dim_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each trade's type dimension key, which is null if any type attribute is null."""
    trades = Inputs(spark, data_dir).trades
    return facts.with_type_key(
        trades, build_dimension(trades, TRADE_TYPE_COLUMNS)
    ).select("line_id", "tipo_id")


def trade_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trade's signed quantity and same-day value without building the star schema."""
    inputs = Inputs(spark, data_dir)
    priced_trades = facts.with_same_day_price(
        inputs.trades, inputs.fundamentals, inputs.quotes, ["line_id"]
    )
    return priced_trades.select("line_id", "quantidade", "cotacao", "valor_total")
