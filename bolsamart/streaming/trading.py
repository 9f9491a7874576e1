"""Streaming jobs for trades.

Any past position or week can still be updated, so its state could never be evicted from a state
store. Each micro-batch instead appends partial aggregates to a table that merges them.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trunc, when, year

from bolsamart.functions.totals import sum_columns
from bolsamart.functions.trades import signed_quantity
from bolsamart.operators.days import collect_days
from bolsamart.operators.joins import salted_lookup
from bolsamart.operators.pick import first_per_key
from bolsamart.session import run_concurrently
from bolsamart.sources.views import (
    POSITION_KEY,
    TICKER_DAY_KEY,
    dated_trades,
    effective_trades,
)
from bolsamart.storage.merged import MergedTable, compact_partitions
from bolsamart.storage.table import Table
from bolsamart.streaming.base import (
    StreamingJob,
    has_batch,
    merge_batch_once,
    upsert_batch_once,
)

# Sheets span years of history. The highest-volume days of a micro-batch each get a partition, and
# the few trades on its remaining days are partitioned by year.
DAY_FOLDERS_PER_BATCH = 200


class Positions(StreamingJob):
    """Maintains every user's share positions, including closed and negative ones."""

    name = "positions"

    @property
    def positions(self) -> MergedTable:
        """The position totals, with one row per user and ticker."""
        agg_fields = (
            "bought bigint, sold bigint, quantity bigint, trades bigint, last_date date"
        )
        schema = f"usuario_id bigint, ticker string, {agg_fields}"
        return self._merged_table("positions", schema, self._totals)

    def stream(self) -> DataFrame:
        return effective_trades(self.inputs.stream("bronze_trades")).withColumns(
            {"quantity": col("change"), "trades": lit(1), "last_date": col("day")}
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        merge_batch_once(self.positions, batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.positions.read()

    @staticmethod
    def _totals(df: DataFrame) -> DataFrame:
        return df.groupBy(*POSITION_KEY).agg(
            *sum_columns("bought", "sold", "quantity", "trades"),
            F.max("last_date").alias("last_date"),
        )


class WeeklyFlows(StreamingJob):
    """Maintains weekly totals per ticker by trade date, updating them when late trades arrive."""

    name = "flows"

    @property
    def flows(self) -> MergedTable:
        """The purchase and sale totals, with one row per ticker and week."""
        agg_fields = "purchases bigint, sales bigint, bought bigint, sold bigint"
        schema = f"ticker string, week_start date, {agg_fields}"
        return self._merged_table("flows", schema, self._totals)

    def stream(self) -> DataFrame:
        sale_flag = col("is_sale").cast("int")
        return effective_trades(self.inputs.stream("bronze_trades")).withColumns(
            {
                "week_start": trunc("day", "week"),
                "purchases": 1 - sale_flag,
                "sales": sale_flag,
            }
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        merge_batch_once(self.flows, batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.flows.read()

    @staticmethod
    def _totals(df: DataFrame) -> DataFrame:
        grouped = df.groupBy("ticker", "week_start")
        return grouped.agg(*sum_columns("purchases", "sales", "bought", "sold"))


class TradePricing(StreamingJob):
    """Prices each trade at its day's first landed quote, regardless of which side arrives first.

    An earlier quote can always arrive late, so all trades must be retained. A stream-stream join
    would hold them all in state, with a hot ticker skewed into one task. They are instead stored
    in a table partitioned by day, and a micro-batch reads only the days for which it has quotes.
    """

    name = "pricing"

    @property
    def priced(self) -> MergedTable:
        """One row per trade with a matching quote. A repriced trade keeps the earliest quote."""
        trade_fields = "line_id bigint, usuario_id bigint, ticker string, day date"
        price_fields = (
            "close double, quantidade bigint, valor_total double, quote_line_id bigint"
        )
        return self._merged_table(
            "priced",
            f"{trade_fields}, {price_fields}",
            lambda df: first_per_key(df, ["line_id"], ["quote_line_id"]),
        )

    @property
    def trades(self) -> Table:
        """All ingested trades, partitioned by day, or by year for low-volume days."""
        trade_fields = (
            "line_id bigint, usuario_id bigint, quantidade int, tipo_negociacao string"
        )
        schema = (
            f"ticker string, day date, {trade_fields}, batch_id bigint, period string"
        )
        return Table(self.spark, f"{self.root}/trades", schema, partition="period")

    @property
    def _quotes(self) -> Table:
        schema = (
            "ticker string, day date, line_id bigint, close double, batch_id bigint"
        )
        return self._daily_table("quotes", schema)

    def stream(self) -> DataFrame:
        trades = dated_trades(self.inputs.stream("bronze_trades")).select(
            *TICKER_DAY_KEY, "line_id", "usuario_id", "quantidade", "tipo_negociacao"
        )
        quotes = self.inputs.stream("bronze_quotes").select(
            *TICKER_DAY_KEY, "line_id", "close"
        )
        combined_df = trades.withColumn("is_quote", lit(False)).unionByName(
            quotes.withColumn("is_quote", lit(True)), allowMissingColumns=True
        )
        return combined_df.dropna(subset=TICKER_DAY_KEY)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if has_batch(self.priced.loads, batch_id):
            return
        batch_df = batch_df.withColumn("batch_id", lit(batch_id))
        quotes = batch_df.where("is_quote")
        trades = batch_df.where("NOT is_quote")
        quote_days, trade_counts_by_day = run_concurrently(
            self.spark,
            lambda: collect_days(quotes),
            lambda: Counter(
                dict(trades.groupBy(col("day").cast("string")).count().collect())
            ),
        )
        periods = {*quote_days, *(day.year for day in quote_days)}
        is_new_trade = col("batch_id") == batch_id
        prior_trades_df = self.trades.read_partitions(periods).drop("period")
        prior_trades_df = prior_trades_df.where(
            ~is_new_trade & col("day").isin(quote_days)
        )
        run_concurrently(
            self.spark,
            lambda: upsert_batch_once(
                self._quotes, quotes, self._first_quotes, batch_id
            ),
            lambda: self._store_trades(trades, trade_counts_by_day, batch_id),
        )
        affected_df = trades.select(*prior_trades_df.columns).union(prior_trades_df)
        prices_df = self._quotes.read_partitions({*quote_days, *trade_counts_by_day})
        prices_df = prices_df.toDF(
            *TICKER_DAY_KEY, "quote_line_id", "close", "quote_batch_id"
        )
        needs_pricing = is_new_trade | (col("quote_batch_id") == batch_id)
        joined_df = salted_lookup(
            affected_df, prices_df, TICKER_DAY_KEY, "inner", salt_by=["line_id"]
        )
        priced_df = joined_df.where(needs_pricing).withColumns(
            {
                "quantidade": signed_quantity(),
                "valor_total": col("close") * col("quantidade"),
            }
        )
        self.priced.loads.append(priced_df, batch_id=batch_id)
        self.priced.compact()

    def read(self) -> DataFrame:
        return self.priced.read().drop("quote_line_id")

    def _store_trades(
        self, trades: DataFrame, counts_by_day: Counter[str], batch_id: int
    ) -> None:
        if has_batch(self.trades, batch_id):
            return
        day = col("day").cast("string")
        top_days = dict(counts_by_day.most_common(DAY_FOLDERS_PER_BATCH))
        period = when(day.isin(list(top_days)), day).otherwise(
            year("day").cast("string")
        )
        partitioned_df = trades.withColumn("period", period).hint("rebalance", "period")
        self.trades.append(partitioned_df, batch_id=batch_id)
        compact_partitions(self.trades)

    @staticmethod
    def _first_quotes(df: DataFrame) -> DataFrame:
        return first_per_key(df, TICKER_DAY_KEY, ["line_id"])
