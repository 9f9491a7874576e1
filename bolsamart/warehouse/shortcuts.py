"""Partial pipelines that reuse the standard steps to produce one output without a full run.

Facts are built directly from the landed files, computing only the silver columns they need. The
results are identical to those built from the stored silver tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from bolsamart.functions.screen import VALUE_SCREEN, Screen
from bolsamart.operators.days import days_to_dataframe
from bolsamart.schemas import (
    BRONZE_SCHEMAS,
    SNAPSHOT_VALUE_FIELDS,
    STATE_METRICS,
    TICKER_RENAMES,
)
from bolsamart.scratch import materialize
from bolsamart.session import run_concurrently
from bolsamart.sources.inputs import Inputs
from bolsamart.sources.sheets import filter_listed_sheets
from bolsamart.storage.table import Table
from bolsamart.warehouse import bronze, facts, gold, market, snapshots
from bolsamart.warehouse.calendar import build_calendar, extend_date_dimension
from bolsamart.warehouse.dimensions import TRADE_TYPE_COLUMNS, build_dimension
from bolsamart.warehouse.layout import Warehouse
from bolsamart.warehouse.ledgers import LEDGER_LINE_KEY
from bolsamart.warehouse.silver import assign_trade_ids

_PAGE_POSITION_COLUMNS = ["page_no", "row_no"]


@dataclass(frozen=True)
class RetainedSnapshots:
    """Both snapshot tables after first-write-wins deduplication, with a calendar of their days."""

    fundamentals: snapshots.FirstWrites
    quotes: snapshots.FirstWrites
    calendar: DataFrame

    @classmethod
    def of(cls, inputs: Inputs) -> RetainedSnapshots:
        """Apply first-write-wins to all landed files."""

        def deduplicate(landed_df: DataFrame) -> snapshots.FirstWrites:
            lines = snapshots.normalize_landed_lines(landed_df)
            return snapshots.FirstWrites.of(
                lines, snapshots.count_lines_per_file(lines)
            )

        fundamentals, quotes = run_concurrently(
            inputs.spark,
            lambda: deduplicate(inputs.fundamentals),
            lambda: deduplicate(inputs.quotes),
        )
        run_days = {*fundamentals.first_file_sizes, *quotes.first_file_sizes}
        return cls(
            fundamentals,
            quotes,
            build_calendar(days_to_dataframe(inputs.spark, run_days)),
        )

    def indicators(self) -> DataFrame:
        """Build the indicator fact rows."""
        fundamentals, quotes = run_concurrently(
            self.calendar.sparkSession,
            lambda: self.fundamentals.silver_rows("fundamentals"),
            lambda: self.quotes.silver_rows("quotes"),
        )
        return facts.indicators(fundamentals, quotes, self.calendar)


def build_indicator_fact(inputs: Inputs, warehouse: Warehouse) -> None:
    """Write the indicator fact and report duplicate snapshots in its sources."""
    retained = RetainedSnapshots.of(inputs)
    run_concurrently(
        inputs.spark,
        lambda: warehouse.gold("fact_indicadores").replace(retained.indicators()),
        lambda: gold.report_duplicate_snapshots(
            warehouse, retained.fundamentals.lines, retained.quotes.lines
        ),
    )


def build_trade_star(inputs: Inputs, warehouse: Warehouse) -> None:
    """Write the trade fact with its date and type dimensions, and report duplicate snapshots."""

    def prepare_market_data() -> tuple[RetainedSnapshots, DataFrame]:
        retained = RetainedSnapshots.of(inputs)
        return retained, materialize(retained.indicators())

    (retained, indicators), trades, trade_types = run_concurrently(
        inputs.spark,
        prepare_market_data,
        lambda: assign_trade_ids(inputs.trades),
        lambda: gold.rebuild(
            warehouse, "dim_tipo", build_dimension(inputs.trades, TRADE_TYPE_COLUMNS)
        ),
    )
    trade_facts = facts.build_trade_facts(
        trades, indicators, retained.calendar, trade_types, inputs.trades
    )
    run_concurrently(
        inputs.spark,
        lambda: warehouse.gold("fact_negociacoes").replace(trade_facts),
        lambda: extend_date_dimension(warehouse.gold("dim_tempo"), retained.calendar),
        lambda: gold.report_duplicate_snapshots(
            warehouse, retained.fundamentals.lines, retained.quotes.lines
        ),
    )


def _write_and_reload_silver(
    warehouse: Warehouse, name: str, schema: str, df: DataFrame
) -> DataFrame:
    table = Table(warehouse.spark, f"{warehouse.root}/silver/{name}", schema)
    table.replace(df)
    return table.read()


def screen_fetches(
    inputs: Inputs, warehouse: Warehouse, screen: Screen = VALUE_SCREEN
) -> DataFrame:
    """Ingest and cast the fetched data, then return opportunities keyed by day and page position."""

    def load_to_silver(source: str) -> DataFrame:
        bronze_df = warehouse.bronze(source).read()
        schema = f"page_no bigint, row_no int, {SNAPSHOT_VALUE_FIELDS[source]}"
        parsed_df = snapshots.to_silver_values(
            bronze_df.withColumnsRenamed(TICKER_RENAMES)
        )
        return facts.with_day_column(
            _write_and_reload_silver(warehouse, f"fetched_{source}", schema, parsed_df)
        )

    market.extract_fetches(warehouse, inputs.pages, inputs.payloads)
    fundamentals, quotes = run_concurrently(
        inputs.spark,
        lambda: load_to_silver("fundamentals"),
        lambda: load_to_silver("quotes"),
    )
    priced_df = facts.with_quote_fallback(fundamentals, quotes, _PAGE_POSITION_COLUMNS)
    return facts.find_opportunities(
        priced_df, screen, order=["day", *_PAGE_POSITION_COLUMNS]
    ).select(
        col("day").alias("extracted_date"),
        *_PAGE_POSITION_COLUMNS,
        "ticker",
        *STATE_METRICS,
    )


def price_sheets(inputs: Inputs, warehouse: Warehouse, run_date: date) -> DataFrame:
    """Ingest and cast the listed users' saved sheets, then value their trades at same-day prices."""
    bronze.land_sheets(
        warehouse, filter_listed_sheets(inputs.sheets, inputs.users), run_date
    )
    bronze_df = bronze.sheet_trades(warehouse, in_bulk=True)
    trades = _write_and_reload_silver(
        warehouse, "sheet_trades", BRONZE_SCHEMAS["negociacoes"], bronze_df
    )
    priced_df = facts.with_same_day_price(
        trades, inputs.fundamentals, inputs.quotes, LEDGER_LINE_KEY
    )
    return priced_df.drop(*TRADE_TYPE_COLUMNS, "extracted_date")
