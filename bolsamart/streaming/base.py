"""Base class and idempotent micro-batch writes shared by the streaming jobs.

None of the jobs uses a watermark. Trades are entered weeks late and dated years ahead, so any
watermark would drop rows.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from bolsamart.sources.inputs import Inputs
from bolsamart.storage.merged import MergedTable
from bolsamart.storage.table import Table
from bolsamart.warehouse.layout import Warehouse

Transform = Callable[[DataFrame], DataFrame]


def has_batch(table: Table, batch_id: int) -> bool:
    """Return whether a micro-batch is already committed. Its id is committed with its rows."""
    last_batch_id = table.receipt().notes.get("batch_id", -1)
    if batch_id < last_batch_id:
        raise RuntimeError(f"{table.path} is ahead of its stream's checkpoint")
    return batch_id == last_batch_id


def merge_batch_once(table: MergedTable, batch_df: DataFrame, batch_id: int) -> None:
    """Merge a micro-batch into a table, unless it is already committed."""
    if not has_batch(table.loads, batch_id):
        table.loads.append(table.merge(batch_df), batch_id=batch_id)
        table.compact()


def upsert_batch_once(
    table: Table, batch_df: DataFrame, merge: Transform, batch_id: int
) -> None:
    """Upsert a micro-batch into the affected partitions, unless it is already committed."""

    def merge_with_existing(existing_df: DataFrame) -> DataFrame:
        combined_df = existing_df.union(batch_df.select(*existing_df.columns))
        return merge(combined_df).hint("rebalance", table.partition)

    if not has_batch(table, batch_id):
        table.revise(batch_df, merge_with_existing, batch_id=batch_id)


@dataclass(frozen=True)
class StreamingJob(ABC):
    """A resumable streaming job that stores its tables and checkpoint in a warehouse."""

    name: ClassVar[str]
    inputs: Inputs
    warehouse: Warehouse

    @property
    def spark(self) -> SparkSession:
        """The warehouse's Spark session."""
        return self.warehouse.spark

    @property
    def root(self) -> str:
        """The root directory for the job's tables and checkpoint."""
        return f"{self.warehouse.root}/streams/{self.name}"

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to `store`."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to the job's tables idempotently."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def stages(self) -> list[StreamingJob]:
        """Return the upstream jobs in execution order, followed by this job."""
        return [self]

    def start(self, interval: str) -> list[StreamingQuery]:
        """Start all stages, polling for new files every `interval` (e.g. '1 minute') until stopped."""
        return [
            stage._writer().trigger(processingTime=interval).start()
            for stage in self.stages()
        ]

    def catch_up(self) -> DataFrame:
        """Process the files that have arrived since the last run, stop, and return the output."""
        for stage in self.stages():
            query = stage._writer().trigger(availableNow=True).start()
            try:
                query.awaitTermination()
            finally:
                query.stop()
        return self.read()

    def _writer(self) -> DataStreamWriter:
        writer = self.stream().writeStream.outputMode("update").foreachBatch(self.store)
        return writer.option("checkpointLocation", f"{self.root}/_checkpoint")

    def _daily_table(self, name: str, schema: str) -> Table:
        return Table(self.spark, f"{self.root}/{name}", schema, partition="day")

    def _merged_table(self, name: str, schema: str, merge: Transform) -> MergedTable:
        return MergedTable(Table(self.spark, f"{self.root}/{name}", schema), merge)

    def _log(self, name: str, schema: str) -> MergedTable:
        return self._merged_table(name, schema, lambda df: df)
