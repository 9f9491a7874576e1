"""A merge-on-read table for frequent, small updates spread across the whole table."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from bolsamart import filesystem
from bolsamart.storage.table import Table

MAX_LOADS = 16


def compact_partitions(table: Table) -> None:
    """Compact each partition that spans more than `MAX_LOADS` loads into a single directory."""
    folders = table.receipt().folders
    load_counts = Counter(folder.split("/")[-1] for folder in folders)
    fragmented_folders = [
        folder for folder in folders if load_counts[folder.split("/")[-1]] > MAX_LOADS
    ]
    if fragmented_folders:
        table.swap(
            fragmented_folders,
            table.read_folders(fragmented_folders).hint("rebalance", table.partition),
        )


@dataclass(frozen=True)
class MergedTable:
    """A table whose updates are appended, then combined with older rows by `merge` on read.

    Write cost therefore scales with the update size, not the table size. Every load must itself be
    an output of `merge`, which must not depend on the order or grouping of its input.
    """

    loads: Table
    merge: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        """Read the current rows, merged across loads."""
        folders = self.loads.receipt().folders
        df = self.loads.read_folders(folders)
        return self.merge(df).select(*df.columns) if len(folders) > 1 else df

    def compact(self) -> None:
        """Compact loads once there are more than `MAX_LOADS`.

        The oldest loads are skipped as long as each is at least as large as all later ones combined.
        """
        folders = self.loads.receipt().folders
        if len(folders) <= MAX_LOADS:
            return
        sizes = self._sizes(folders)
        start = next(
            (i for i in range(len(folders) - 2) if sizes[i] < sum(sizes[i + 1 :])),
            len(folders) - 2,
        )
        self.loads.swap(
            folders[start:], self.merge(self.loads.read_folders(folders[start:]))
        )

    def _sizes(self, folders: Sequence[str]) -> list[int]:
        spark, root = self.loads.spark, self.loads.path
        return [
            filesystem.size_in_bytes(spark, f"{root}/{folder}") for folder in folders
        ]
