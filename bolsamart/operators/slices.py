"""Deterministic range partitioning into roughly equal slices, for order-dependent operations.

Spark's range partitioning resamples its boundaries each time it is planned, so two passes over the
same rows may disagree. Here the boundaries are computed once and embedded as literals. A row's
slice depends only on that row, across all passes and task retries. Sampling only balances the
slices; it never affects results.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    struct,
    substring,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, StringType

SLICE_COLUMN = "_slice"

SLICE_ROWS_SETTING = "spark.bolsamart.sliceRows"
# A task can sort this many rows of a few hundred bytes each without spilling to disk.
DEFAULT_SLICE_ROWS = 1_000_000
# Smaller slices are not worth the task overhead, even if cores are idle.
MIN_SLICE_ROWS = 12_500
# These limit how much is sorted in one task and collected to the driver, regardless of input size.
MAX_SLICES = 20_000
MAX_SAMPLES = 500_000
MAX_BOUNDARY_CHARACTERS = 200
SAMPLES_PER_SLICE = 200


def choose_slice_count(
    spark: SparkSession, row_count: int, slices_per_core: int = 1
) -> int:
    """Return a slice count that keeps slices small and, given enough rows, uses every core."""
    rows_per_slice = int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
    parallelism = min(
        slices_per_core * spark.sparkContext.defaultParallelism,
        row_count // MIN_SLICE_ROWS,
    )
    return min(max(parallelism, math.ceil(row_count / rows_per_slice), 1), MAX_SLICES)


def sample_slice_boundaries(
    df: DataFrame, key: Column, row_count: int, slices_per_core: int = 1
) -> list[dict]:
    """Return ascending values of the struct `key` that split `df` evenly, or [] for small inputs.

    The sample is sorted on an executor, and only the selected boundaries are collected.
    """
    slice_count = choose_slice_count(df.sparkSession, row_count, slices_per_core)
    if slice_count == 1:
        return []
    sample_size = min(slice_count * SAMPLES_PER_SLICE, MAX_SAMPLES, row_count)
    sample = df.sample(sample_size / row_count, seed=0).select(key.alias("key"))
    key_fields = (
        (
            substring(col("key")[field.name], 1, MAX_BOUNDARY_CHARACTERS).alias(
                field.name
            )
            if field.dataType == StringType()
            else col("key")[field.name].alias(field.name)
        )
        for field in sample.schema["key"].dataType
    )
    truncated = sample.select(struct(*key_fields).alias("key"))
    sorted_sample = truncated.repartition(1).sortWithinPartitions("key")
    numbered = sorted_sample.withColumn("place", monotonically_increasing_id() + 1)
    boundaries = numbered.where(
        (col("place") * slice_count % sample_size < slice_count)
        & (col("place") < sample_size)
    )
    return [json.loads(row[0]) for row in boundaries.select(to_json("key")).collect()]


def with_slice_id(df: DataFrame, key: Column, boundaries: list[dict]) -> DataFrame:
    """Add `SLICE_COLUMN`, the number of `boundaries` less than the row's key.

    This is a binary search with one projection per step, because Spark compiles projections but
    interprets lambda functions.
    """
    keyed = df.withColumns({"_key": key, SLICE_COLUMN: lit(0)})
    boundary_array = from_json(
        lit(json.dumps(boundaries)), ArrayType(keyed.schema["_key"].dataType)
    )
    for bit in reversed(range(len(boundaries).bit_length())):
        candidate_id = col(SLICE_COLUMN) + 2**bit
        is_above_boundary = get(boundary_array, candidate_id - 1) < col("_key")
        keyed = keyed.withColumn(
            SLICE_COLUMN,
            when(is_above_boundary, candidate_id).otherwise(col(SLICE_COLUMN)),
        )
    return keyed.drop("_key")
