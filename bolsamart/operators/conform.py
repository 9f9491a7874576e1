"""Conform DataFrames to a declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bround, col, lit

from bolsamart.schemas import columns

_FRACTIONAL_TYPES = ("float", "double", "decimal")
_INTEGRAL_TYPES = ("int", "bigint")


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the schema's columns by name and cast them to the declared types.

    Fractional values cast to an integer type are rounded half to even rather than truncated.
    """
    source_types = dict(df.dtypes)
    target_types = columns(schema)
    missing = [name for name in target_types if name not in source_types]
    if missing:
        raise ValueError(f"the rows lack the columns {missing}")

    def cast_column(name: str, dtype: str) -> Column | str:
        if source_types[name] == dtype:
            return name
        needs_rounding = dtype in _INTEGRAL_TYPES and source_types[name].startswith(
            _FRACTIONAL_TYPES
        )
        return (bround(name) if needs_rounding else col(name)).cast(dtype).alias(name)

    return df.select(
        *(cast_column(name, dtype) for name, dtype in target_types.items())
    )


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    row = lit(None).cast(f"struct<{schema}>").alias("row")
    return spark.range(1).select(row).select("row.*").limit(0)
