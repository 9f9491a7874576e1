"""Scratch storage for intermediate results, shared by all executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from bolsamart import filesystem


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="bolsamart-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Make a new folder under `spark.checkpoint.dir` that lasts until the application ends."""
    name = f"bolsamart-{label}-{uuid.uuid4().hex}"
    return filesystem.make_temporary_folder(spark, _get_checkpoint_dir(spark), name)


def _write_and_reload(df: DataFrame, folder: str) -> DataFrame:
    path = f"{folder}/{uuid.uuid4().hex}"
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to scratch storage and read it back, so it is computed only once.

    This truncates the lineage and survives executor loss. Using Parquet also enables downstream
    column pruning and gives the optimizer accurate size statistics.
    """
    return _write_and_reload(df, create_scratch_folder(df.sparkSession, "step"))


@contextmanager
def short_lived_copies(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a variant of `materialize` whose files are deleted when the context exits."""
    folder = create_scratch_folder(spark, "steps")
    try:
        yield lambda df: _write_and_reload(df, folder)
    finally:
        filesystem.remove_if_owned(spark, folder)
