"""Streaming jobs for the fundamentals and quote feeds."""

from __future__ import annotations

from abc import abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, struct

from bolsamart.functions.screen import VALUE_SCREEN, Screen
from bolsamart.operators.days import collect_days
from bolsamart.operators.pick import first_per_key
from bolsamart.schemas import (
    SILVER_TO_BRONZE_NAMES,
    DAILY_QUOTE_SCHEMA,
    FUNDAMENTAL_FIELDS,
    INDICATORS,
    STATE_FIELDS,
)
from bolsamart.sources import fetches
from bolsamart.sources.pages import parse_pages
from bolsamart.sources.payloads import parse_payloads
from bolsamart.sources.views import TICKER_DAY_KEY
from bolsamart.storage.folders import read_folder
from bolsamart.storage.merged import MergedTable
from bolsamart.storage.table import Table
from bolsamart.streaming.base import (
    StreamingJob,
    has_batch,
    merge_batch_once,
    upsert_batch_once,
)
from bolsamart.warehouse.facts import (
    ARRIVAL_ORDER,
    STATE_KEY,
    apply_screen,
    with_quote_fallback,
)
from bolsamart.warehouse.snapshots import to_silver_values

_ALERT_SCHEMA = f"ticker string, {STATE_FIELDS}, day date"
_SMALL_ARROW_BATCHES = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"


class _FetchJob(StreamingJob):
    """Base class for jobs that parse each incoming fetch once and quarantine unusable ones."""

    @property
    def unusable(self) -> MergedTable:
        """The fetches that returned no usable data, with the failure reason."""
        return self._log("unusable", f"{fetches.FETCH_SCHEMA}, problem string")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Each stream runs in a cloned session, so this setting does not affect other jobs.
        batch_df.sparkSession.conf.set(*_SMALL_ARROW_BATCHES)
        parsed_df = self._parse(batch_df).persist()
        try:
            merge_batch_once(self.unusable, fetches.unusable(parsed_df), batch_id)
            self._store_usable(parsed_df.where("problem IS NULL"), batch_id)
        finally:
            parsed_df.unpersist()

    @abstractmethod
    def _parse(self, batch_df: DataFrame) -> DataFrame:
        """Parse the raw fetches in a micro-batch."""

    @abstractmethod
    def _store_usable(self, parsed_df: DataFrame, batch_id: int) -> None:
        """Write the usable fetches of a micro-batch."""


class PageLanding(_FetchJob):
    """Ingests fundamentals pages by day. A newer fetch of a page replaces the older one's rows."""

    name = "pages"

    @property
    def pages(self) -> Table:
        """The parsed page rows. An empty page has one placeholder row with a null `row_no`."""
        metadata_fields = f"{fetches.FETCH_SCHEMA}, problem string, row_no int"
        return self._daily_table("pages", f"{metadata_fields}, {FUNDAMENTAL_FIELDS}")

    def stream(self) -> DataFrame:
        return self.inputs.stream("fundamentals_pages")

    def read(self) -> DataFrame:
        """Return the latest usable fetch of each page, with its row and distinct ticker counts."""
        return (
            self.pages.read()
            .groupBy(*fetches.PAGE_KEY, "fetch_id")
            .agg(
                count("row_no").alias("row_count"),
                count_distinct("papel").alias("tickers"),
            )
        )

    def _parse(self, batch_df: DataFrame) -> DataFrame:
        return parse_pages(batch_df)

    def _store_usable(self, parsed_df: DataFrame, batch_id: int) -> None:
        upsert_batch_once(self.pages, parsed_df, fetches.newest_usable, batch_id)


class QuoteBoard(_FetchJob):
    """Maintains each ticker's latest price from incoming quote payloads."""

    name = "board"

    @property
    def board(self) -> MergedTable:
        """The latest observation and the observation count for each ticker."""
        order_fields = "fetched_at timestamp_ntz, fetch_id bigint, row_no int"
        observation_fields = f"day date, {order_fields}, close double, change double"
        schema = f"ticker string, {observation_fields}, observations bigint"
        return self._merged_table("board", schema, self._latest)

    def stream(self) -> DataFrame:
        return self.inputs.stream("quote_payloads")

    def read(self) -> DataFrame:
        return self.board.read().drop("fetched_at", "row_no")

    def _parse(self, batch_df: DataFrame) -> DataFrame:
        return parse_payloads(batch_df)

    def _store_usable(self, parsed_df: DataFrame, batch_id: int) -> None:
        valid_df = parsed_df.where("stock IS NOT NULL AND close > 0")
        observations_df = valid_df.withColumns(
            {"ticker": col("stock"), "observations": lit(1)}
        )
        merge_batch_once(self.board, observations_df, batch_id)

    @staticmethod
    def _latest(df: DataFrame) -> DataFrame:
        observation = struct(*fetches.RECENCY_ORDER, "row_no", "day", "close", "change")
        return (
            df.groupBy("ticker")
            .agg(
                F.max(observation).alias("latest"),
                F.sum("observations").alias("observations"),
            )
            .select("ticker", "latest.*", "observations")
        )


class QuoteIngest(StreamingJob):
    """Deduplicates quotes by ticker and day, keeping the first landed even if it arrives late.

    The stored day partitions serve as the state. A state store would keep the full history live.
    """

    name = "quotes"

    @property
    def history(self) -> Table:
        """The quote history, partitioned by day."""
        return self._daily_table("quotes", DAILY_QUOTE_SCHEMA)

    def stream(self) -> DataFrame:
        return self.inputs.stream("bronze_quotes").where("ticker IS NOT NULL")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        upsert_batch_once(
            self.history,
            batch_df,
            lambda df: first_per_key(df, TICKER_DAY_KEY, ARRIVAL_ORDER),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.history.read().drop("run_no")


@dataclass(frozen=True)
class PassingStates(StreamingJob):
    """Screens incoming fundamentals and appends each micro-batch's distinct passing states.

    This is a separate stage so that it can prune quotes to the batch's days, whereas a
    stream-static join would scan them all for every batch. It also deduplicates rows before
    they reach a state store, where many identical rows would be skewed into a single task.
    """

    name = "passing"
    screen: Screen = VALUE_SCREEN

    @property
    def folder(self) -> str:
        """The output directory. A replay can append duplicates, which are dropped downstream."""
        return f"{self.root}/states"

    def stream(self) -> DataFrame:
        df = self.inputs.stream("bronze_fundamentals").where("ticker IS NOT NULL")
        # Prune columns here, because the streaming plan determines what each micro-batch scans.
        return df.select(
            *TICKER_DAY_KEY, *(SILVER_TO_BRONZE_NAMES[name] for name in INDICATORS)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        unpriced_days = collect_days(batch_df.where("cotacao IS NULL"))
        quotes_df = self.inputs.quotes.where(col("day").isin(unpriced_days))
        priced_df = with_quote_fallback(
            to_silver_values(batch_df), quotes_df, ["line_id"]
        )
        metrics_df = priced_df.select(
            *TICKER_DAY_KEY, *(col(name).cast("float") for name in INDICATORS)
        )
        states_df = (
            apply_screen(metrics_df, self.screen)
            .groupBy(*STATE_KEY)
            .agg(F.min("day").alias("day"))
        )
        states_df.write.mode("append").parquet(self.folder)

    def read(self) -> DataFrame:
        return read_folder(self.spark, self.folder, _ALERT_SCHEMA)


@dataclass(frozen=True)
class OpportunityAlerts(StreamingJob):
    """Appends one alert for each new state in which a stock passes the screen.

    Deduplication uses Spark's state store, so a micro-batch's cost depends only on its own size.
    """

    name = "alerts"
    screen: Screen = VALUE_SCREEN

    @property
    def alerts(self) -> MergedTable:
        """All alerts raised so far."""
        return self._log("alerts", _ALERT_SCHEMA)

    @property
    def _passing(self) -> PassingStates:
        return PassingStates(self.inputs, self.warehouse, self.screen)

    def stages(self) -> list[StreamingJob]:
        return [self._passing, self]

    def stream(self) -> DataFrame:
        # Use a glob, because a plain directory path must already exist when the stream starts.
        states_df = self.spark.readStream.schema(_ALERT_SCHEMA).parquet(
            f"{self._passing.folder}/*.parquet"
        )
        return states_df.dropDuplicates(STATE_KEY)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if has_batch(self.alerts.loads, batch_id):
            # Spark commits the state of a replayed micro-batch only when its output is consumed.
            batch_df.write.format("noop").mode("append").save()
        merge_batch_once(self.alerts, batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.alerts.read()
