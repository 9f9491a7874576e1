"""Parquet tables updated with the write-audit-publish pattern.

Spark writes each load to a new directory, the primary key is validated on the written files, and
only then does a manifest make the load visible. Partial or invalid loads are never exposed, and
published directories are immutable. Commits rely on atomically creating a single file, because
object stores cannot rename a directory atomically. A table supports one writer at a time.

    load=1/, load=2/, ...        one directory per write, with a subdirectory per partition if any
    _receipts/0000000003.json    the latest manifest lists the active directories
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from threading import RLock
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bolsamart import filesystem
from bolsamart.operators.conform import conform_to_schema, empty_dataframe
from bolsamart.operators.constraints import ConstraintError, check_primary_key
from bolsamart.schemas import columns
from bolsamart.storage.receipts import WriteManifest, ManifestStore

# Number of table versions to retain, including the current one.
RETAINED_VERSIONS_SETTING = "spark.bolsamart.keptVersions"
DEFAULT_RETAINED_VERSIONS = 5

# Parquet v2 delta-encodes ids, so dense ids take almost no space.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

# Spark replaces a view by dropping and recreating it, and several warehouses may share a view name.
CATALOG_LOCK = RLock()


def _parse_load_number(folder: str) -> int:
    return int(folder.split("/")[0].removeprefix("load="))


@dataclass(frozen=True)
class Table:
    """A versioned table at `path`. Reads return no rows until the first load creates it.

    `partition` names a low-cardinality, non-null column. Once the catalog `view` is registered,
    it is refreshed after every load.
    """

    spark: SparkSession
    path: str
    schema: str
    partition: str | None = None
    primary_key: str | None = None
    view: str | None = None

    def receipt(self) -> WriteManifest:
        """Return the manifest of the last published load."""
        return self._receipts.latest()

    def read(self) -> DataFrame:
        """Read the current snapshot, which stays readable until its version expires."""
        return self.read_folders(self.receipt().folders)

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read the given directories of the table."""
        if not folders:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        df = reader.parquet(*(f"{self.path}/{folder}" for folder in folders))
        return df.select(*columns(self.schema))

    def read_partitions(self, partition_values: Iterable[Any]) -> DataFrame:
        """Read the published rows of the given partitions, without listing the others."""
        return self.read_folders(self._partition_folders(partition_values))

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in `df`, as strings."""
        partitions_df = (
            df.select(self.partition)
            .distinct()
            .select(col(self.partition).cast("string"))
        )
        return [row[0] for row in partitions_df.collect()]

    def append(self, df: DataFrame, **notes: Any) -> None:
        """Append rows without rewriting existing files. New keys must exceed all existing keys."""
        self.swap([], df, **notes)

    def replace(self, df: DataFrame, **notes: Any) -> None:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        self.swap(self.receipt().folders, df, **notes)

    def replace_partitions(
        self, partition_values: Iterable[Any], df: DataFrame
    ) -> None:
        """Overwrite the given partitions with `df`, whose rows must all belong to them."""
        self.swap(self._partition_folders(partition_values), df)

    def revise(
        self,
        updates_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        **notes: Any,
    ) -> None:
        """Rewrite the partitions present in `updates_df` with `transform(existing rows)`."""
        affected_partitions = (
            self.partitions_of(updates_df) if self.receipt().folders else []
        )
        folders = self._partition_folders(affected_partitions)
        self.swap(folders, transform(self.read_folders(folders)), **notes)

    def stage(self, df: DataFrame) -> str:
        """Write `df` as an unpublished load, under a number that no manifest has referenced."""
        load = f"load={max([self.receipt().last_load, *map(_parse_load_number, self._loads())]) + 1}"
        writer = (
            conform_to_schema(df, self.schema)
            .write.mode("append")
            .options(**_PARQUET_OPTIONS)
        )
        filesystem.make_folder(self.spark, f"{self.path}/{load}")
        writer.parquet(f"{self.path}/{load}", partitionBy=self.partition)
        return load

    def swap(
        self, replaced_folders: Collection[str], df: DataFrame, **notes: Any
    ) -> None:
        """Atomically replace the given active directories with `df` and commit `notes`."""
        previous = self.receipt()
        removed = set(replaced_folders)
        retained = [folder for folder in previous.folders if folder not in removed]
        load = self.stage(df)
        added = self._folders_of(load)
        max_id = previous.max_id if retained else 0
        if self.primary_key and added:
            load_max_id = self._audit(load, above=max_id if retained else None)
            added, max_id = (
                ([], max_id) if load_max_id is None else (added, load_max_id)
            )
        if previous.version and not (added or removed or notes):
            filesystem.remove_if_owned(self.spark, f"{self.path}/{load}")
            return
        version = previous.version + 1
        notes = {**previous.notes, **notes}
        self._receipts.publish(
            WriteManifest(
                version, retained + added, max_id, notes, _parse_load_number(load)
            )
        )
        self._refresh_view()
        if version > self._kept_versions:
            self.expire()

    def expired_paths(self, kept_versions: int | None = None) -> list[str]:
        """List directories and manifests that no retained version needs and are safe to delete."""
        manifest_paths = self._receipts.files()
        num_versions = kept_versions or self._kept_versions
        retained = [
            self._receipts.read(path) for path in manifest_paths[-num_versions:]
        ] or [WriteManifest()]
        referenced_folders = {
            folder for manifest in retained for folder in manifest.folders
        }
        referenced_loads, expired = set(map(_parse_load_number, referenced_folders)), []
        for load in self._loads():
            if _parse_load_number(load) in referenced_loads:
                expired += [
                    folder
                    for folder in self._folders_of(load)
                    if folder not in referenced_folders
                ]
            elif _parse_load_number(load) <= retained[-1].last_load:
                expired.append(load)
        return [
            *manifest_paths[:-num_versions],
            *(f"{self.path}/{folder}" for folder in expired),
        ]

    def expire(self, kept_versions: int | None = None) -> list[str]:
        """Delete the `expired_paths` written by this application, and return the remaining ones."""
        expired = self.expired_paths(kept_versions)
        return [
            path for path in expired if not filesystem.remove_if_owned(self.spark, path)
        ]

    def register(self) -> None:
        """Register the catalog view over the published loads. None may be partially replaced."""
        loads = set(map(_parse_load_number, self.receipt().folders))
        dtypes = columns(self.schema)
        if loads:
            load_filter = f"load IN ({', '.join(map(str, sorted(loads)))})"
            query = f"SELECT {', '.join(dtypes)} FROM parquet.`{self.path}` WHERE {load_filter}"
        else:
            null_exprs = (
                f"CAST(NULL AS {dtype}) AS {column}" for column, dtype in dtypes.items()
            )
            query = f"SELECT {', '.join(null_exprs)} LIMIT 0"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.view} COMMENT '{self.path}' AS {query}"
        )

    @property
    def _receipts(self) -> ManifestStore:
        return ManifestStore(self.spark, self.path)

    @property
    def _kept_versions(self) -> int:
        return max(
            int(
                self.spark.conf.get(
                    RETAINED_VERSIONS_SETTING, str(DEFAULT_RETAINED_VERSIONS)
                )
            ),
            1,
        )

    def _audit(self, load: str, above: int | None) -> int | None:
        try:
            return check_primary_key(self.read_folders([load]), self.primary_key, above)
        except ConstraintError:
            filesystem.remove_if_owned(self.spark, f"{self.path}/{load}")
            raise

    def _refresh_view(self) -> None:
        catalog = self.spark.catalog
        with CATALOG_LOCK:
            view_exists = self.view and catalog.tableExists(self.view)
            if view_exists and catalog.getTable(self.view).description == self.path:
                self.register()

    def _loads(self) -> list[str]:
        return [
            name
            for name in filesystem.list_directory(self.spark, self.path)
            if name.startswith("load=")
        ]

    def _partition_folders(self, partition_values: Iterable[Any]) -> list[str]:
        partition_names = {f"{self.partition}={value}" for value in partition_values}
        return [
            folder
            for folder in self.receipt().folders
            if folder.split("/")[-1] in partition_names
        ]

    def _folders_of(self, load: str) -> list[str]:
        if not self.partition:
            return [load]
        names = filesystem.list_directory(self.spark, f"{self.path}/{load}")
        return [
            f"{load}/{name}" for name in names if name.startswith(f"{self.partition}=")
        ]
