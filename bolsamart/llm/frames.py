"""Spark helpers for the text operators: bounded Arrow batches and size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from bolsamart.llm.arrays import lengths_to_offsets, is_run_start
from bolsamart.workers import iter_with_memory_release

# Processing text with NumPy takes roughly 20 times its size in memory.
BATCH_BYTES = 4 * 2**20
MAX_BROADCAST_BYTES = 64 * 2**20
_FIXED_WIDTH_TYPES = {
    "boolean",
    "tinyint",
    "smallint",
    "int",
    "bigint",
    "float",
    "double",
}


def iter_bounded_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Return row slices of similar byte size, each exceeding `max_bytes` by at most its last text."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    num_slices = offsets[-1] // max_bytes + 1
    slice_starts = np.flatnonzero(
        is_run_start(offsets[:-1] * num_slices // (offsets[-1] + 1))
    ).tolist()
    return map(slice, slice_starts, [*slice_starts[1:], len(texts)])


def iter_bounded_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split `batches` into non-empty batches with up to roughly `max_bytes` of `column` each."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_bounded_slices(batch[column], max_bytes)
    )


def to_python_strings(texts: pa.Array) -> list[str]:
    """Decode to Python strings, converting nulls to empty strings and replacing invalid UTF-8."""
    contents = (
        texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    )
    return [content.decode(errors="replace") for content in contents]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name based on `name` that does not collide with any in `df`."""
    existing = {column.lower() for column in df.columns}
    return next(
        candidate
        for suffix in count()
        if (candidate := f"_{name}_{suffix}") not in existing
    )


def add_columns(
    df: DataFrame,
    text_col: str,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to each slice of `text_col`.

    Existing columns with the same names are replaced. Only the text column is sent to Python.
    """
    result_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(result_type)

    def to_struct(columns: Sequence) -> pa.StructArray:
        arrays = [
            pa.array(column, field.type) for column, field in zip(columns, arrow_type)
        ]
        return pa.StructArray.from_arrays(arrays, fields=list(arrow_type))

    @arrow_udf(result_type)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunks = (
            texts[row_slice]
            for texts in batches
            for row_slice in iter_bounded_slices(texts, max_bytes)
        )
        return iter_with_memory_release(to_struct(compute(texts)) for texts in chunks)

    temp_col = unique_column_name(df, "computed")
    # Mark the UDF nondeterministic, or the optimizer copies it into filters and evaluates it twice.
    result_df = df.withColumn(
        temp_col, compute_udf.asNondeterministic()(col(text_col).cast("string"))
    )
    fields = {name: col(temp_col)[name] for name in result_type.names}
    return result_df.withColumns(fields).drop(temp_col)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it is fixed-width and small enough."""
    if any(dtype not in _FIXED_WIDTH_TYPES for _, dtype in df.dtypes):
        return df
    estimated_bytes = df.count() * 8 * (len(df.columns) + 1)
    return broadcast(df) if estimated_bytes <= MAX_BROADCAST_BYTES else df


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` across all shuffle partitions, for compute-heavy work on small data.

    Without an explicit count, Spark would coalesce small partitions and leave cores idle.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
