"""Dense, ordered ids without the single-partition bottleneck of a global row number."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
)

from bolsamart.operators.slices import (
    SLICE_COLUMN,
    sample_slice_boundaries,
    choose_slice_count,
    with_slice_id,
)

# The low 33 bits of `monotonically_increasing_id` are the zero-based row index in a partition.
_PARTITION_ROW_MASK = 2**33 - 1

Order = Sequence[Column | str]


def nulls_last(columns: Sequence[str]) -> list[Column]:
    """Return sort expressions that order each column with nulls last."""
    return [expr for name in columns for expr in (isnull(name), col(name))]


def _number_slices(
    sliced: DataFrame, order: Order, offsets: list[int], after: int
) -> DataFrame:
    """Sort and number each slice in its own task, continuing from the slice's row offset."""
    first_ids = json.dumps([after + offset + 1 for offset in offsets])
    first_id = from_json(lit(first_ids), "array<bigint>")[col(SLICE_COLUMN)]
    row_index = monotonically_increasing_id().bitwiseAND(_PARTITION_ROW_MASK)
    return (
        sliced.repartitionById(len(offsets), SLICE_COLUMN)
        .sortWithinPartitions(*order)
        .select((first_id + row_index).alias("id"), "*")
        .drop(SLICE_COLUMN)
    )


def _number_by_sampled_bounds(
    df: DataFrame, order: Order, row_count: int, after: int
) -> DataFrame:
    key = struct(*order)
    boundaries = sample_slice_boundaries(df, key, row_count)
    sliced = with_slice_id(df, key, boundaries)
    slice_sizes = (
        dict(sliced.groupBy(SLICE_COLUMN).count().collect()) if boundaries else {}
    )
    offsets = accumulate(
        (slice_sizes.get(i, 0) for i in range(len(boundaries))), initial=0
    )
    return _number_slices(sliced, order, list(offsets), after)


def with_dense_ids(df: DataFrame, order: Order, after: int = 0) -> DataFrame:
    """Prepend a consecutive `id` column, starting at `after + 1`, in ascending `order`.

    Slice boundaries are fixed and `order` must have no ties, so ids are stable across task retries.
    The `order` columns are scanned three times before the single shuffle, so materialize `df`
    first if it is expensive to compute.
    """
    return _number_by_sampled_bounds(df, order, df.count(), after)


def count_rows_per_day(df: DataFrame) -> dict[date, int]:
    """Return the row count for each `day`."""
    return dict(df.groupBy("day").count().collect())


def with_dense_ids_by_day(
    df: DataFrame, daily_counts: Mapping[date, int], then_by: Order, after: int = 0
) -> DataFrame:
    """Add dense ids ordered by a non-null `day`, given exact counts from `count_rows_per_day`.

    Like `with_dense_ids`, but needs no scan before the shuffle if every day fits in a slice.
    """
    order, daily_counts = ["day", *then_by], dict(sorted(daily_counts.items()))
    spark = df.sparkSession
    row_count = sum(daily_counts.values())
    slice_count = choose_slice_count(spark, row_count)
    if any(count > row_count / slice_count for count in daily_counts.values()):
        return _number_by_sampled_bounds(df, order, row_count, after)
    # Parallelize even small inputs, since each day may be written to its own file.
    rows_per_slice = row_count / max(slice_count, spark.sparkContext.defaultParallelism)
    boundaries, offsets = [], [0]
    for day, cumulative_count in zip(daily_counts, accumulate(daily_counts.values())):
        if len(offsets) * rows_per_slice <= cumulative_count < row_count:
            boundaries.append({"day": day.isoformat()})
            offsets.append(cumulative_count)
    return _number_slices(
        with_slice_id(df, struct("day"), boundaries), order, offsets, after
    )
