"""Utilities for releasing memory in Spark's Python workers between tasks.

A worker is reused for the lifetime of its executor, and its allocators retain freed memory.
Without an explicit release, each worker would stay at the peak memory usage of its largest task.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterable, Iterator
from typing import TypeVar

import pyarrow as pa

Result = TypeVar("Result")


def release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the operating system."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def iter_with_memory_release(results: Iterable[Result]) -> Iterator[Result]:
    """Yield a task's lazy results, calling `release_memory` before and after iteration."""
    release_memory()
    yield from results
    release_memory()
