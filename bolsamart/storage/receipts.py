"""Versioned manifest files that record a dataset's contents and its writer's progress."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from bolsamart import filesystem


@dataclass(frozen=True)
class WriteManifest:
    """The state of a dataset after a write. `notes` holds writer-defined progress metadata."""

    version: int = 0
    folders: list[str] = field(default_factory=list)
    max_id: int = 0
    notes: dict[str, Any] = field(default_factory=dict)
    last_load: int = 0


@dataclass(frozen=True)
class ManifestStore:
    """Manifest storage for the dataset at `path`. Parquet readers ignore these files."""

    spark: SparkSession
    path: str

    def latest(self) -> WriteManifest:
        """Return the latest manifest, or an empty one if none exists."""
        latest_path = filesystem.find_last_glob_match(
            self.spark, f"{self.path}/_receipts/*.json"
        )
        return self.read(latest_path) if latest_path else WriteManifest()

    def files(self) -> list[str]:
        """List the paths of all manifests, oldest first."""
        names = filesystem.list_directory(self.spark, f"{self.path}/_receipts")
        return [
            f"{self.path}/_receipts/{name}" for name in names if name.endswith(".json")
        ]

    def read(self, manifest_path: str) -> WriteManifest:
        """Read the manifest at one of the paths returned by `files`."""
        return WriteManifest(
            **json.loads(filesystem.read_text(self.spark, manifest_path))
        )

    def publish(self, manifest: WriteManifest) -> None:
        """Commit a manifest. Fails if another writer has already committed the same version."""
        manifest_path = f"{self.path}/_receipts/{manifest.version:010d}.json"
        filesystem.create_text_atomically(
            self.spark, manifest_path, json.dumps(asdict(manifest))
        )
