"""Readers for the input tables in a data directory, using their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bolsamart import filesystem
from bolsamart.operators.conform import empty_dataframe
from bolsamart.schemas import INPUT_SCHEMAS, TICKER_RENAMES, columns


def _standardize_column_names(df: DataFrame, table: str) -> DataFrame:
    timestamp_cols = [
        name
        for name, dtype in columns(INPUT_SCHEMAS[table]).items()
        if dtype == "timestamp_ntz"
    ]
    dated_df = df.select(
        "*", *(col(name).cast("date").alias("day") for name in timestamp_cols)
    )
    return dated_df.drop("_extracted_date").withColumnsRenamed(TICKER_RENAMES)


@dataclass(frozen=True)
class Inputs:
    """Input tables stored under `folder`, each as a `<table>.parquet` file or directory.

    Column names are standardized on read: `ticker` for the ticker, `day` for the ingestion or
    fetch date.
    """

    spark: SparkSession
    folder: str
    bytes_per_micro_batch: int = 64 * 2**30

    def read(self, table: str) -> DataFrame:
        """Read an input table as a batch DataFrame."""
        reader = self.spark.read.schema(INPUT_SCHEMAS[table])
        return _standardize_column_names(
            reader.parquet(f"{self.folder}/{table}.parquet"), table
        )

    def stream(self, table: str) -> DataFrame:
        """Read an input table as a streaming file source."""
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[table])
        reader = reader.option("maxBytesPerTrigger", self.bytes_per_micro_batch)
        # The streaming file source rejects a single-file path, but accepts a glob that matches one.
        return _standardize_column_names(
            reader.parquet(f"{self.folder}/{{{table}.parquet}}"), table
        )

    @property
    def fundamentals(self) -> DataFrame:
        """All ingested snapshots of the fundamentals page."""
        return self.read("bronze_fundamentals")

    @property
    def quotes(self) -> DataFrame:
        """All ingested snapshots of the quote list."""
        return self.read("bronze_quotes")

    @property
    def trades(self) -> DataFrame:
        """Trade rows from each user's most recently ingested sheet."""
        return self.read("bronze_trades")

    @property
    def users(self) -> DataFrame:
        """The workbook's user list."""
        return self.read("bronze_users")

    @property
    def pages(self) -> DataFrame:
        """Fetched HTML pages of the fundamentals listing."""
        return self.read("fundamentals_pages")

    @property
    def payloads(self) -> DataFrame:
        """Fetched JSON pages of the quote list."""
        return self.read("quote_payloads")

    @property
    def sheets(self) -> DataFrame:
        """CSV sheets saved since the last ingestion, each containing a user's full ledger."""
        return self.read("workbook_sheets")

    @property
    def executions(self) -> DataFrame:
        """Broker-confirmed prices and fees for ingested trades. Empty if the table is missing."""
        if filesystem.exists(self.spark, f"{self.folder}/trade_executions.parquet"):
            return self.read("trade_executions")
        return empty_dataframe(self.spark, INPUT_SCHEMAS["trade_executions"])
