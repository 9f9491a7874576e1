"""Look up cells by header name in tables with varying column order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, array_position, get, lit, nullif


def find_header_positions(headers: Column | str, names: Sequence[str]) -> Column:
    """Return the 1-based position of the first header equal to each name, or 0 if missing."""
    return array(*(array_position(headers, name) for name in names)).cast("array<int>")


def cell_at(cells: Column | str, position: Column) -> Column:
    """Return the cell text at a 1-based position, or null if it is empty or out of range."""
    return nullif(get(cells, position - 1), lit(""))
