"""Primary key and unique constraint checks, since Parquet does not enforce them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    lit,
    shiftright,
    struct,
    to_json,
    zeroifnull,
)

MAX_ERROR_EXAMPLES = 5


class ConstraintError(ValueError):
    """Raised when rows violate a constraint of the target table."""


def raise_on_violations(violations: DataFrame, message: str) -> None:
    """Raise `ConstraintError` with a few example rows if `violations` is not empty."""
    examples = violations.select(to_json(struct("*"))).take(MAX_ERROR_EXAMPLES)
    if examples:
        raise ConstraintError(
            f"{message}, for example {', '.join(row[0] for row in examples)}"
        )


def _count_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(count("*").alias("row_count"))


def find_unique_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their `row_count`, ignoring keys that contain a null."""
    return _count_by_key(df.dropna(subset=list(keys)), keys).where("row_count > 1")


def find_primary_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that are duplicated or contain a null, with their `row_count`."""
    is_violation = col("row_count") > 1
    for key in keys:
        is_violation |= col(key).isNull()
    return _count_by_key(df, keys).where(is_violation)


def summarize_key(df: DataFrame, key: str) -> DataFrame:
    """Summarize an integer key in one row: `distinct_keys`, `row_count`, `lowest` and `highest`.

    Each key sets one bit in a 64-bit bitmap, so the count is exact but shuffles up to 64 times less
    data than a regular distinct count.
    """
    bit_position = col(key).bitwiseAND(63).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_position)
    bucket_stats = df.groupBy(shiftright(key, 6)).agg(
        bit_count(bit_or(bit_mask)).alias("keys"),
        count("*").alias("row_count"),
        F.min(key).alias("lowest"),
        F.max(key).alias("highest"),
    )
    return bucket_stats.agg(
        zeroifnull(F.sum("keys")).alias("distinct_keys"),
        zeroifnull(F.sum("row_count")).alias("row_count"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    )


def check_primary_key(df: DataFrame, key: str, above: int | None = None) -> int | None:
    """Validate that an integer key is unique, non-null and exceeds the stored max `above`, if given.

    Returns the maximum key, or None if `df` is empty.
    """
    distinct_keys, row_count, min_key, max_key = summarize_key(df, key).collect()[0]
    if distinct_keys != row_count:
        raise_on_violations(
            find_primary_key_violations(df, [key]), f"{key} is null or repeated"
        )
    if row_count and above is not None and min_key <= above:
        raise ConstraintError(
            f"{key} {min_key} is not above the stored maximum {above}"
        )
    return max_key
