"""Write arrays to shared storage from one task and memory-map them from any other."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow import fs


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    if "://" in path and not path.startswith("file:"):
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(use_mmap=True), os.path.abspath(
        path.removeprefix("file:")
    )


@contextmanager
def new_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via rename, so task retries and speculative execution are safe."""
    filesystem, resolved_path = _resolve_path(path)
    parent_dir = os.path.dirname(resolved_path)
    temp_path = f"{parent_dir}/_{uuid.uuid4().hex}.draft"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(temp_path) as file:
        yield file
    filesystem.move(temp_path, resolved_path)


def write_arrays(path: str, columns: Mapping[str, np.ndarray | pa.Array]) -> None:
    """Write equal-length arrays to an uncompressed Arrow file."""
    batch = pa.record_batch(dict(columns))
    with new_file(path) as file, pa.ipc.new_file(file, batch.schema) as writer:
        writer.write_batch(batch)


def memory_map_arrays(path: str) -> pa.RecordBatch:
    """Memory-map the arrays in an Arrow file, so that all workers on a machine share its pages.

    Unmounted filesystems such as `hdfs://` cannot be memory-mapped, so the file is read instead.
    """
    filesystem, resolved_path = _resolve_path(path)
    with filesystem.open_input_file(resolved_path) as source:
        return pa.ipc.open_file(source).get_batch(0)
