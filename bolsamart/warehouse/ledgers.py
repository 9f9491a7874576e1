"""The bronze store of all users' ledgers, in which each ledger is replaced as a whole.

A ledger arrives as rows of the landed trades, or as a saved sheet. The users whose ledgers change
on a given day are spread across all buckets under any bucketing scheme, so rewriting their files
would mean rewriting the whole store every day. Instead a ledger is appended under a new `version`,
which supersedes earlier versions on read.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, max_by

from bolsamart.operators.joins import lookup, salted_lookup
from bolsamart.operators.running import OrderedGroups, row_count, sum_of
from bolsamart.schemas import BRONZE_SCHEMAS
from bolsamart.scratch import materialize
from bolsamart.storage.merged import MergedTable
from bolsamart.storage.table import Table
from bolsamart.warehouse.layout import Warehouse

LEDGER_LINE_KEY = ["usuario_id", "row_no"]
# The `row_no` of a ledger's header row, which lets an empty ledger supersede its previous version.
HEADER_ROW = 0
# Each user takes two numbers, so a broadcast at this limit is tens of megabytes.
MAX_BROADCAST_USERS = 1_000_000


def drop_header_rows(ledgers_df: DataFrame) -> DataFrame:
    """Filter out header rows, keeping only the trade lines."""
    return ledgers_df.where(col("row_no") != HEADER_ROW)


def _filter_latest_versions(rows: DataFrame) -> DataFrame:
    """Keep each user's highest `version`, determined from the header rows alone."""
    headers_df = rows.where(col("row_no") == HEADER_ROW)
    latest_df = materialize(
        headers_df.groupBy("usuario_id").agg(F.max("version").alias("latest"))
    )
    is_superseded = col("version") < col("latest")
    if latest_df.count() <= MAX_BROADCAST_USERS:
        return lookup(
            rows, broadcast(latest_df), ["usuario_id"], "left_anti", where=is_superseded
        )
    return salted_lookup(
        rows,
        latest_df,
        ["usuario_id"],
        "left_anti",
        salt_by=["row_no"],
        where=is_superseded,
    )


def _to_ledger_rows(trades: DataFrame) -> DataFrame:
    numbered = OrderedGroups.of(trades, ["usuario_id"], ["line_id"]).so_far(
        row_no=row_count()
    )
    return numbered.rows.withColumnRenamed("day", "extracted_date")


@dataclass(frozen=True)
class LedgerStore:
    """Versioned ledger storage for a warehouse. Lines from landed trades keep their `line_id`."""

    warehouse: Warehouse

    @property
    def table(self) -> Table:
        """The underlying table, with all versions not yet removed by compaction."""
        path = f"{self.warehouse.root}/bronze/negociacoes"
        schema = f"{BRONZE_SCHEMAS['negociacoes']}, line_id bigint, version int"
        return Table(self.warehouse.spark, path, schema)

    @property
    def exists(self) -> bool:
        """Whether anything has been stored."""
        return self.table.receipt().version > 0

    @property
    def has_sheets(self) -> bool:
        """Whether sheets have been extracted, after which `line_id` no longer orders the lines."""
        return "has_sheets" in self.table.receipt().notes

    def take_in_landed(self, trades: DataFrame) -> None:
        """Incrementally ingest ledgers landed since the last call. The first call is a full load.

        A ledger is new if its `line_id` or day exceeds the stored high watermark. It does
        not replace a sheet that was extracted on the same day or later.
        """
        receipt = self.table.receipt()
        max_line_id, max_day = trades.agg(F.max("line_id"), F.max("day")).collect()[0]
        if max_line_id is None:
            return
        if "landed" not in receipt.notes:
            ledgers_df = _to_ledger_rows(trades).withColumn("version", lit(0))
            self._append(ledgers_df, landed=[max_line_id, str(max_day)])
            return
        watermark_line_id, watermark_day = receipt.notes["landed"]
        watermark_day = date.fromisoformat(watermark_day)
        if max_line_id <= watermark_line_id and max_day <= watermark_day:
            return
        new_trades_df = trades.where(
            (col("line_id") > watermark_line_id) | (col("day") > watermark_day)
        )
        users_df = new_trades_df.groupBy("usuario_id").agg(F.max("day").alias("day"))
        stored_headers_df = self.table.read().where(col("row_no") == HEADER_ROW)
        is_outdated = col("extracted_date") >= col("day")
        users_df = lookup(
            users_df, stored_headers_df, ["usuario_id"], "left_anti", where=is_outdated
        )
        headers_df = materialize(
            users_df.select("usuario_id", lit(HEADER_ROW).alias("row_no"))
        )
        lines_df = materialize(lookup(trades, headers_df, ["usuario_id"], "left_semi"))
        ledgers_df = _to_ledger_rows(lines_df).unionByName(
            headers_df, allowMissingColumns=True
        )
        new_watermark = [max_line_id, str(max(max_day, watermark_day))]
        self._append(
            ledgers_df.withColumn("version", lit(receipt.version + 1)),
            landed=new_watermark,
        )

    def take_in_sheets(self, ledgers_df: DataFrame) -> None:
        """Ingest sheet ledgers, each with its header row, superseding their users' current ones."""
        extra_columns = {
            "line_id": lit(None),
            "version": lit(self.table.receipt().version + 1),
        }
        self._append(ledgers_df.withColumns(extra_columns), has_sheets=True)

    def lines(self) -> DataFrame:
        """Return the lines of every user's current ledger."""
        return drop_header_rows(
            MergedTable(self.table, _filter_latest_versions).read()
        ).drop("version")

    def numbered_lines(self) -> DataFrame:
        """Return the current lines with a sequential `id` from 1, assigned in user and row order.

        A line's id is its row number plus the line count of all preceding users. A single join thus
        selects the current versions and supplies their offsets, without sorting the lines.
        """
        stored_df = self.table.read()
        line_counts_df = stored_df.groupBy("usuario_id", "version").agg(
            F.max("row_no").alias("lines")
        )
        latest_aggs = F.max("version").alias("version"), max_by(
            "lines", "version"
        ).alias("lines")
        users_df = materialize(
            line_counts_df.groupBy("usuario_id").agg(*latest_aggs)
        ).withColumn("all", lit(0))
        running_totals = OrderedGroups.of(users_df, ["all"], ["usuario_id"]).so_far(
            through=sum_of("lines")
        )
        offset = (col("through") - col("lines")).alias("before")
        offsets_df = running_totals.rows.select("usuario_id", "version", offset)
        lines_df = salted_lookup(
            drop_header_rows(stored_df),
            offsets_df,
            ["usuario_id", "version"],
            "inner",
            salt_by=["row_no"],
        )
        return lines_df.withColumn("id", col("before") + col("row_no"))

    def _append(self, ledgers_df: DataFrame, **notes: object) -> None:
        self.table.append(ledgers_df, **notes)
        MergedTable(self.table, _filter_latest_versions).compact()
