"""Top-N selection and deduplication per key. Map-side reduction keeps hot-key shuffles small."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, max_by, min_by

_FIXED_WIDTH_TYPES = {"boolean", "int", "bigint", "float", "double", "date"}


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows per key in `order`, with their one-based rank as `place`.

    Spark applies the row number limit both before and after the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).where(col("place") <= limit)


def _select_one_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    direction: Callable[[str], Column],
    agg_func: Callable[[str, str], Column],
) -> DataFrame:
    value_types = {name: dtype for name, dtype in rows.dtypes if name not in keys}
    if len(order) == 1 and set(value_types.values()) <= _FIXED_WIDTH_TYPES:
        # Fixed-width types allow hash aggregation, which avoids both sorts.
        deduplicated = rows.groupBy(*keys).agg(
            *(agg_func(name, order[0]).alias(name) for name in value_types)
        )
        return deduplicated.select(*rows.columns)
    return top_per_key(rows, keys, [direction(name) for name in order], 1).drop("place")


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return each key's row with the lowest `order`, which must be non-null and have no ties."""
    return _select_one_per_key(rows, keys, order, asc, min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return each key's row with the highest `order`, which must be non-null and have no ties."""
    return _select_one_per_key(rows, keys, order, desc, max_by)
