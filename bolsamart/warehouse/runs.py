"""End-to-end pipeline runs. Each is idempotent and safe to retry after a failure."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from bolsamart.functions.screen import VALUE_SCREEN, Screen
from bolsamart.session import run_concurrently
from bolsamart.sources.inputs import Inputs
from bolsamart.sources.sheets import filter_listed_sheets
from bolsamart.warehouse import bronze, calendar, gold, market, silver
from bolsamart.warehouse.layout import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """A single pipeline run that loads `inputs` into `warehouse`.

    Attributes:
        run_date: Extraction date for users and sheets. Later snapshots and fetches are deferred.
        since: Skip snapshots and fetches dated before this day.
        strict: Fail the run on rejected users or values that do not fit their type.
        fill_calendar_gaps: Also add days without a run to the calendar.
        screen: Screening rules used to identify opportunities.
    """

    inputs: Inputs
    warehouse: Warehouse
    run_date: date
    since: date | None = None
    strict: bool = False
    fill_calendar_gaps: bool = False
    screen: Screen = VALUE_SCREEN

    def extract(self) -> None:
        """Ingest days with new fetches, the user list, and the listed users' sheets into bronze."""
        run_concurrently(
            self.warehouse.spark,
            self._extract_fetches,
            self._extract_sheets,
            self._extract_users,
        )

    def transform(self) -> None:
        """Load the landed and extracted data into silver, then build gold."""
        inputs, warehouse = self.inputs, self.warehouse
        run_concurrently(
            warehouse.spark,
            self.load_histories,
            lambda: silver.load_trades(warehouse, inputs.trades),
            lambda: silver.load_users(warehouse, inputs.users, self.strict),
        )
        self._build_gold()
        warehouse.register()

    def extract_transform_export(self, export_dir: str) -> dict[str, DataFrame]:
        """Extract and transform the sources concurrently, then build and export gold."""
        inputs, warehouse = self.inputs, self.warehouse

        def process_snapshots() -> None:
            self._extract_fetches()
            self.load_histories()

        def process_trades() -> None:
            self._extract_sheets()
            silver.load_trades(warehouse, inputs.trades)

        def process_users() -> None:
            silver.load_users(warehouse, self._extract_users(), self.strict)

        run_concurrently(
            warehouse.spark, process_trades, process_snapshots, process_users
        )
        self._build_gold()
        exported_tables, _ = run_concurrently(
            warehouse.spark,
            lambda: gold.export_gold(warehouse, export_dir),
            warehouse.register,
        )
        log.info("exported the gold tables to %s", export_dir)
        return exported_tables

    def load_histories(self) -> None:
        """Append new snapshots to silver and add their days to the calendar."""
        inputs, warehouse = self.inputs, self.warehouse

        def load_source(source: str, landed_df: DataFrame) -> None:
            silver.load_arrivals(
                warehouse, source, self._due(landed_df), self._is_due, self.strict
            )

        run_concurrently(
            warehouse.spark,
            lambda: load_source("fundamentals", inputs.fundamentals),
            lambda: load_source("quotes", inputs.quotes),
        )
        silver.load_calendar(warehouse)
        if self.fill_calendar_gaps:
            calendar.fill_gaps(warehouse.silver("tempo"))

    def _extract_fetches(self) -> None:
        pages = self._due(self.inputs.pages)
        payloads = self._due(self.inputs.payloads)
        market.extract_fetches(self.warehouse, pages, payloads)

    def _extract_sheets(self) -> None:
        sheets = filter_listed_sheets(self.inputs.sheets, self.inputs.users)
        bronze.land_sheets(self.warehouse, sheets, self.run_date)

    def _extract_users(self) -> DataFrame:
        return bronze.land_users(self.warehouse, self.inputs.users, self.run_date)

    def _is_due(self, day: date) -> bool:
        return (self.since or day) <= day <= self.run_date

    def _due(self, df: DataFrame) -> DataFrame:
        df = df.where(col("day") <= self.run_date)
        return df.where(col("day") >= self.since) if self.since else df

    def _build_gold(self) -> None:
        log.info(
            "loaded silver; what was set aside is in %s/reports", self.warehouse.root
        )
        gold.build_gold(self.warehouse, self.screen)
        log.info("built gold as of %s", self.run_date)
