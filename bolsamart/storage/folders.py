"""Plain Parquet directories readable by any tool, overwritten fully or by day or user partition."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from bolsamart import filesystem
from bolsamart.operators.conform import conform_to_schema, empty_dataframe
from bolsamart.schemas import columns
from bolsamart.storage.receipts import ManifestStore


def write_folder(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite an entire directory with `df`, ignoring the session's partition overwrite mode."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path, compression="zstd")


def read_folder(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet directory with an explicit schema to avoid schema inference."""
    return spark.read.schema(schema).parquet(path).select(*columns(schema))


@dataclass(frozen=True)
class KeyedFolders:
    """A dataset partitioned by `key`, whose partitions are overwritten independently."""

    spark: SparkSession
    path: str
    schema: str
    key: str

    @property
    def receipts(self) -> ManifestStore:
        """The manifest store that tracks the writer's progress."""
        return ManifestStore(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the dataset. Filters on the key benefit from partition pruning."""
        if not filesystem.exists(self.spark, self.path):
            return empty_dataframe(self.spark, self.schema)
        return read_folder(self.spark, self.path, self.schema)

    def read_only(self, partition_values: Collection[object]) -> DataFrame:
        """Read only the given partitions, without listing the others."""
        if not partition_values:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, partition_values)).select(
            *columns(self.schema)
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`. Only large partitions get multiple files."""
        self._overwrite(conform_to_schema(df, self.schema).hint("rebalance", self.key))

    def empty(self, partition_value: object) -> None:
        """Truncate a partition by overwriting it with an empty DataFrame."""
        write_folder(
            empty_dataframe(self.spark, self.schema).drop(self.key),
            self._folder(partition_value),
        )

    def _overwrite(self, df: DataFrame) -> None:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(self.key).parquet(self.path)

    def _folder(self, partition_value: object) -> str:
        return f"{self.path}/{self.key}={partition_value}"
