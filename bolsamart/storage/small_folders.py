"""Per-user Parquet partitions, optimized for many small files where per-file overhead dominates."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from pathlib import Path
from threading import Lock

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bolsamart import filesystem
from bolsamart.operators.conform import conform_to_schema
from bolsamart.storage.folders import KeyedFolders

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_LISTING_LOCK = Lock()
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_BUFFER_BYTES, _BATCH_ROWS = 2**16, 5000
# For files of a few dozen rows, dictionary encoding and statistics cost more than they save.
_PARQUET_OPTIONS = {
    "use_dictionary": False,
    "write_statistics": False,
    "store_schema": False,
}


def _get_task_count(spark: SparkSession) -> int:
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


@contextmanager
def _limit_listing_parallelism(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap partition discovery parallelism.

    Spark runs one listing task per directory, and only a session config can change that.
    """
    with _LISTING_LOCK:
        previous_value = spark.conf.get(_LISTING_PARALLELISM_SETTING)
        spark.conf.set(
            _LISTING_PARALLELISM_SETTING,
            min(int(previous_value), _get_task_count(spark)),
        )
        try:
            yield
        finally:
            spark.conf.set(_LISTING_PARALLELISM_SETTING, previous_value)


def _split_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int | None, pa.RecordBatch]]:
    """Split batches wherever the key changes, yielding `(key value, slice)` pairs."""
    for batch in batches:
        runs = pc.run_end_encode(batch[key])
        ends = runs.run_ends.to_pylist()
        for value, start, end in zip(runs.values.to_pylist(), [0, *ends], ends):
            yield value, batch[start:end]


def _create_folder_if_absent(folder: Path) -> bool:
    try:
        folder.mkdir(parents=True)
    except FileExistsError:
        return False
    return True


def _write_new_folders(
    root: Path, key: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write new partitions from batches sorted by key, and yield the remaining rows.

    Each file stays hidden until it is fully written. A retried task finds that the directory
    already exists, and yields its rows instead.
    """
    for value, group in groupby(_split_batches_by_key(batches, key), itemgetter(0)):
        folder, slices = root / f"{key}={value}", map(itemgetter(1), group)
        if value is None or not _create_folder_if_absent(folder):
            yield from slices
            continue
        data_batches = (batch_slice.drop_columns(key) for batch_slice in slices)
        temp_path = folder / ".draft"
        first_batch = next(data_batches)
        with (
            pa.BufferedOutputStream(
                pa.OSFile(str(temp_path), "w"), _BUFFER_BYTES
            ) as stream,
            pq.ParquetWriter(stream, first_batch.schema, **_PARQUET_OPTIONS) as writer,
        ):
            for batch in chain([first_batch], data_batches):
                writer.write_batch(batch)
        temp_path.rename(folder / "part-00000.parquet")


def _read_file_batches(
    root: str, key: str, schema: pa.Schema, folders: Iterable[str]
) -> Iterator[pa.RecordBatch]:
    """Yield batches from the given partitions, adding the key column. Missing columns are null."""
    column_names = schema.names
    dtypes = schema.types
    key_type = schema.field(key).type
    for folder in folders:
        raw_value = folder.removeprefix(f"{key}=")
        value = pa.scalar(
            None if raw_value == _NULL_PARTITION else int(raw_value), key_type
        )
        for file_name in os.listdir(f"{root}/{folder}"):
            if file_name.startswith((".", "_")):
                continue
            with pa.OSFile(f"{root}/{folder}/{file_name}") as file:
                is_small = file.size() <= _BUFFER_BYTES
                reader = pq.ParquetFile(
                    pa.BufferReader(file.read_buffer()) if is_small else file
                )
                for batch in reader.iter_batches(_BATCH_ROWS, use_threads=False):
                    arrays_by_name = dict(zip(batch.schema.names, batch.columns))
                    arrays_by_name[key] = pa.repeat(value, len(batch))
                    arrays = [
                        (
                            arrays_by_name[column]
                            if column in arrays_by_name
                            else pa.nulls(len(batch), dtype)
                        )
                        for column, dtype in zip(column_names, dtypes)
                    ]
                    yield pa.RecordBatch.from_arrays(arrays, schema=schema)


def _read_folders(
    root: str, key: str, schema: pa.Schema, shares: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read the `folders` assigned to a task, combining small files into larger batches."""
    folders = (
        name
        for assignment in shares
        for name in assignment["folders"].flatten().to_pylist()
    )
    buffered_batches, row_count = [], 0
    for batch in _read_file_batches(root, key, schema, folders):
        buffered_batches.append(batch)
        row_count += len(batch)
        if row_count >= _BATCH_ROWS:
            yield pa.concat_batches(buffered_batches)
            buffered_batches, row_count = [], 0
    if buffered_batches:
        yield pa.concat_batches(buffered_batches)


class SmallFolders(KeyedFolders):
    """`KeyedFolders` for a high-cardinality integer key, where each partition fits in one task."""

    def read(self) -> DataFrame:
        """Read the dataset with many directories per task. Filters on the key prune partitions."""
        with _limit_listing_parallelism(self.spark):
            return super().read().coalesce(_get_task_count(self.spark))

    def read_all(self) -> DataFrame:
        """Read the same rows as `read`, optimized for full scans and without partition pruning.

        Spark takes far longer to open a small file than to read it. On a locally mounted
        filesystem, the directories are therefore distributed across tasks and read with Arrow.
        """
        root = filesystem.get_local_path(self.spark, self.path)
        if not root or not filesystem.exists(self.spark, self.path):
            return self.read()
        names = [name for name in os.listdir(root) if name.startswith(f"{self.key}=")]
        task_ids = range(max(min(_get_task_count(self.spark), len(names)), 1))
        folders = pa.array(
            [names[task_id :: len(task_ids)] for task_id in task_ids],
            pa.list_(pa.string()),
        )
        assignments = pa.table(
            {"task": pa.array(task_ids, pa.int32()), "folders": folders}
        )
        schema = StructType.fromDDL(self.schema)
        read_assigned = partial(_read_folders, root, self.key, to_arrow_schema(schema))
        assignments_df = self.spark.createDataFrame(assignments).repartitionById(
            len(task_ids), "task"
        )
        return assignments_df.mapInArrow(read_assigned, schema)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`.

        On a locally mounted filesystem, Hadoop may spawn a process for every file and directory it
        creates, so tasks write new partitions with Arrow. Spark always overwrites existing ones.
        """
        partitioned_df = conform_to_schema(df, self.schema).repartition(
            _get_task_count(self.spark), self.key
        )
        if root := filesystem.get_local_path(self.spark, self.path):
            write_new = partial(_write_new_folders, Path(root), self.key)
            partitioned_df = partitioned_df.sortWithinPartitions(self.key).mapInArrow(
                write_new, partitioned_df.schema
            )
        self._overwrite(partitioned_df)
