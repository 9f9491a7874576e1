"""Silver history tables for quotes and fundamentals, with first-write-wins per ticker and day.

Snapshots arrive as files, and reruns produce several per day. A row is dropped only if an earlier
file has the same ticker and day, so duplicates within a file and rows with a null ticker are kept.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_if, lit, struct

from bolsamart.functions.parsing import percent_fraction
from bolsamart.operators.conform import conform_to_schema
from bolsamart.operators.joins import lookup
from bolsamart.operators.numbering import count_rows_per_day, with_dense_ids_by_day
from bolsamart.schemas import (
    PERCENT_METRICS,
    SILVER_SCHEMAS,
    BRONZE_TO_SILVER_NAMES,
    SNAPSHOT_VALUE_FIELDS,
    TICKER_RENAMES,
    columns,
)
from bolsamart.scratch import materialize
from bolsamart.sources.views import TICKER_DAY_KEY
from bolsamart.storage.table import Table

# Precedence within a day: stored rows, then landed files, then files extracted from fetches.
STORED, LANDED, FETCHED = range(3)
_LOAD_ORDER_FIELDS = "origin int, run_no bigint, page_no bigint, line_id bigint"


class SnapshotFile(NamedTuple):
    """Identifies a snapshot file by day, origin and run number."""

    day: date
    origin: int
    run_no: int

    @property
    def name(self) -> str:
        """The file's identifier in a history table's commit metadata."""
        return "/".join(map(str, self))

    @classmethod
    def named(cls, name: str) -> SnapshotFile:
        """Parse a `day/origin/run_no` identifier."""
        day, origin, run_no = name.split("/")
        return cls(date.fromisoformat(day), int(origin), int(run_no))


def normalize_landed_lines(snapshots: DataFrame) -> DataFrame:
    """Add the `origin` and `page_no` load-order columns to landed snapshot rows."""
    return snapshots.withColumns({"origin": lit(LANDED), "page_no": lit(0)})


def normalize_fetched_lines(bronze_df: DataFrame) -> DataFrame:
    """Normalize fetched rows so they can be unioned with the output of `normalize_landed_lines`."""
    renames = {**TICKER_RENAMES, "extracted_date": "day", "row_no": "line_id"}
    return bronze_df.withColumnsRenamed(renames).withColumn("origin", lit(FETCHED))


def count_lines_per_file(lines: DataFrame) -> dict[SnapshotFile, int]:
    """Collect the line count of each snapshot file. There are only a few files per day."""
    counts = lines.groupBy(*SnapshotFile._fields).count().collect()
    return {SnapshotFile(*file_key): line_count for *file_key, line_count in counts}


def to_silver_values(lines: DataFrame) -> DataFrame:
    """Parse any percentage strings into 32-bit fractions and apply the silver column names."""
    percent_cols = [name for name in PERCENT_METRICS if name in lines.columns]
    parsed_df = lines.withColumns(
        {name: percent_fraction(name, "float") for name in percent_cols}
    )
    return parsed_df.withColumnsRenamed(BRONZE_TO_SILVER_NAMES)


def _belongs_to_files(files: Collection[SnapshotFile]) -> Column:
    """Build a predicate matching lines from `files`. The `day` filter enables partition pruning."""
    file_name = concat_ws(
        "/", *(col(field).cast("string") for field in SnapshotFile._fields)
    )
    days = {file.day for file in files}
    names = [file.name for file in files]
    return col("day").isin(sorted(days)) & file_name.isin(names)


@dataclass(frozen=True)
class FirstWrites:
    """Lines retained by first-write-wins: each day's first file, plus lines `added` by reruns."""

    of_first_files: DataFrame
    first_file_sizes: Mapping[date, int]
    added: DataFrame | None = None

    @classmethod
    def of(
        cls,
        lines: DataFrame,
        files: Mapping[SnapshotFile, int],
        stored_df: DataFrame | None = None,
    ) -> FirstWrites:
        """Apply first-write-wins by anti-joining only the rerun lines against earlier writes.

        `files` must contain `count_lines_per_file(lines)`, plus a zero-count entry with origin
        `STORED` for each day of the existing silver rows in `stored_df`.
        """
        reruns = [
            file
            for previous, file in pairwise(sorted(files))
            if file.day == previous.day
        ]
        first_file_sizes = {file.day: files[file] for file in files.keys() - reruns}
        if not reruns:
            return cls(lines, first_file_sizes)
        write_keys = lines.select(*TICKER_DAY_KEY, "origin", "run_no")
        if stored_df is not None:
            stored_keys = stored_df.select(
                "ticker", "extracted_date", lit(STORED), lit(0)
            )
            write_keys = write_keys.union(stored_keys)
        write_order = struct("origin", "run_no")
        is_rerun = _belongs_to_files(reruns)
        first_writes = (
            write_keys.where(col("day").isin([file.day for file in reruns]))
            .groupBy(*TICKER_DAY_KEY)
            .agg(F.min(write_order).alias("first_turn"))
        )
        is_later_write = write_order > col("first_turn")
        added_df = lookup(
            lines.where(is_rerun),
            first_writes,
            TICKER_DAY_KEY,
            "left_anti",
            where=is_later_write,
        )
        return cls(lines.where(~is_rerun), first_file_sizes, materialize(added_df))

    @property
    def lines(self) -> DataFrame:
        """All retained lines."""
        return (
            self.of_first_files
            if self.added is None
            else self.of_first_files.union(self.added)
        )

    def silver_rows(self, source: str, after: int = 0) -> DataFrame:
        """Conform 'quotes' or 'fundamentals' lines to the silver schema, with ids from `after + 1`."""
        daily_counts = Counter(self.first_file_sizes)
        daily_counts.update(
            None if self.added is None else count_rows_per_day(self.added)
        )
        # Cast before the shuffle, since typed rows are smaller.
        parsed_df = to_silver_values(self.lines).withColumnRenamed(
            "day", "extracted_date"
        )
        typed_df = conform_to_schema(
            parsed_df, f"{_LOAD_ORDER_FIELDS}, {SNAPSHOT_VALUE_FIELDS[source]}"
        )
        typed_df = typed_df.withColumnRenamed("extracted_date", "day")
        numbered_df = with_dense_ids_by_day(
            typed_df, +daily_counts, list(columns(_LOAD_ORDER_FIELDS)), after
        )
        return conform_to_schema(
            numbered_df.withColumnRenamed("day", "extracted_date"),
            SILVER_SCHEMAS[source],
        )


def select_first_writes(lines: DataFrame) -> DataFrame:
    """Apply first-write-wins as if loading into an empty history table."""
    return FirstWrites.of(lines, count_lines_per_file(lines)).lines


def repeated_snapshots(fundamentals: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return each `ticker` and `day` duplicated in either table, with its row count in both."""
    is_quote = col("is_quote")
    return (
        fundamentals.select(*TICKER_DAY_KEY, lit(False).alias("is_quote"))
        .union(quotes.select(*TICKER_DAY_KEY, lit(True)))
        .where("ticker IS NOT NULL")
        .groupBy(*TICKER_DAY_KEY)
        .agg(
            count_if(~is_quote).alias("fundamentals_rows"),
            count_if(is_quote).alias("quote_rows"),
        )
        .where("fundamentals_rows > 1 OR quote_rows > 1")
    )


def get_loaded_files(history: Table) -> set[SnapshotFile]:
    """Return the files loaded into `history`. The list is committed atomically with their rows."""
    return set(map(SnapshotFile.named, history.receipt().notes.get("files", [])))


@dataclass(frozen=True)
class PendingLoad:
    """The snapshot files not yet loaded into a history table, and their lines."""

    history: Table
    source: str
    files: dict[SnapshotFile, int]
    lines: DataFrame

    @classmethod
    def of(cls, history: Table, source: str, lines: DataFrame) -> PendingLoad:
        """Exclude files already loaded, since reloading would duplicate their null-ticker rows."""
        input_files = count_lines_per_file(lines)
        pending_files = {
            file: input_files[file]
            for file in input_files.keys() - get_loaded_files(history)
        }
        pending_lines = (
            lines
            if pending_files == input_files
            else lines.where(_belongs_to_files(pending_files))
        )
        return cls(history, source, pending_files, pending_lines)

    def new_rows(self) -> DataFrame:
        """The silver rows that this load adds, with ids that continue from the stored maximum."""
        pending_days = {file.day for file in self.files}
        stored_days = pending_days & {
            file.day for file in get_loaded_files(self.history)
        }
        files = self.files | {SnapshotFile(day, STORED, 0): 0 for day in stored_days}
        first_writes = FirstWrites.of(
            self.lines, files, self.history.read_partitions(stored_days)
        )
        return first_writes.silver_rows(
            self.source, after=self.history.receipt().max_id
        )

    def append(self) -> None:
        """Append the new rows, creating the history table if it does not exist."""
        if self.files or not self.history.receipt().version:
            file_names = sorted(
                file.name for file in {*get_loaded_files(self.history), *self.files}
            )
            self.history.append(self.new_rows(), files=file_names)
