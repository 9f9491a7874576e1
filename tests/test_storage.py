"""Tests for atomic table commits and shared scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, lit

from bolsamart import filesystem
from bolsamart.operators.constraints import ConstraintError
from bolsamart.scratch import materialize, create_scratch_folder, short_lived_copies
from bolsamart.storage import merged
from bolsamart.storage.table import RETAINED_VERSIONS_SETTING, Table
from tests.support import list_parquet_files, settings, to_sorted_tuples


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        spark, str(tmp_path / "table"), "id bigint", primary_key="id", view="published"
    )


def ids(df):
    return [key for (key,) in to_sorted_tuples(df, "id")]


def test_missing_table_reads_as_empty_with_schema(table):
    assert table.read().dtypes == [("id", "bigint")]
    assert table.read().count() == 0


def test_append_preserves_existing_files(spark, table):
    table.append(spark.range(1, 3), step="first")
    existing_files = list_parquet_files(table.path)
    table.append(spark.range(3, 5))
    assert ids(table.read()) == [1, 2, 3, 4]
    assert existing_files < list_parquet_files(table.path)
    assert (table.receipt().max_id, table.receipt().notes) == (4, {"step": "first"})


def test_rejected_or_failed_loads_are_not_visible(spark, table):
    table.append(spark.range(1, 3))
    with pytest.raises(ConstraintError, match="repeated"):
        table.replace(spark.range(5, 7).union(spark.range(6, 8)))
    with pytest.raises(ConstraintError, match="stored maximum"):
        table.append(spark.range(2, 4))
    with pytest.raises(SparkRuntimeException):
        table.append(spark.range(3, 90).where(assert_true(col("id") < 80).isNull()))
    table.stage(spark.range(50, 60))
    assert ids(table.read()) == [1, 2]
    table.append(spark.range(3, 4))
    assert ids(table.read()) == [1, 2, 3]


def test_replace_can_read_from_target_and_preserves_reader_snapshot(spark, table):
    table.replace(spark.range(1, 3))
    for _ in range(3):
        snapshot = table.read()
        table.replace(snapshot.select((col("id") * 2).alias("id")))
    assert (ids(snapshot), ids(table.read())) == ([4, 8], [8, 16])
    table.replace(spark.range(0))
    assert (ids(table.read()), table.receipt().max_id) == ([], 0)


def test_revise_rewrites_only_affected_partitions_and_can_empty_them(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id bigint, part int", partition="part")
    df = spark.range(9).withColumn("part", (col("id") % 3).cast("int"))
    table.append(df)
    unaffected_files = {path for path in table.read().inputFiles() if "part=2" in path}
    table.revise(df.where("part < 2"), lambda existing_df: existing_df.where("id = 3"))
    assert ids(table.read()) == [2, 3, 5, 8]
    assert unaffected_files < set(table.read().inputFiles())


def test_view_reflects_only_committed_loads(spark, table):
    table.register()
    assert spark.table("published").count() == 0
    table.replace(spark.range(1, 3))
    previous_snapshot = table.read()
    table.replace(spark.range(3, 5))
    with pytest.raises(ConstraintError):
        table.replace(spark.range(7, 8).union(spark.range(7, 8)))
    table.stage(spark.range(8, 9))
    assert (ids(spark.table("published")), ids(previous_snapshot)) == ([3, 4], [1, 2])


def names(paths):
    return sorted(Path(path).name for path in paths)


def test_retention_deletes_own_versions_and_only_lists_those_of_other_apps(
    spark, table, monkeypatch
):
    with settings(spark, {RETAINED_VERSIONS_SETTING: "2"}):
        table.replace(spark.range(1))
        monkeypatch.setattr(filesystem, "_made_by_this_application", set())
        for size in (2, 3, 4, 5):
            table.replace(spark.range(size))
        assert names(table.expired_paths()) == ["0000000001.json", "load=1"]
    assert names(Path(table.path).glob("load=*")) == ["load=1", "load=4", "load=5"]
    assert len(list(Path(table.path).glob("_receipts/*.json"))) == 3


def test_compaction_rewrites_only_fragmented_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merged, "MAX_LOADS", 2)
    table = Table(spark, str(tmp_path), "id bigint, part int", partition="part")
    for rows in ([(1, 1), (2, 2)], [(3, 1)], [(4, 1)]):
        table.append(spark.createDataFrame(rows, table.schema))
        merged.compact_partitions(table)
    table.expire(kept_versions=1)
    assert table.receipt().folders == ["load=1/part=2", "load=4/part=1"]
    assert ids(table.read()) == [1, 2, 3, 4] and len(list_parquet_files(tmp_path)) == 2


def test_compaction_preserves_totals_and_skips_large_existing_load(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(merged, "MAX_LOADS", 2)
    base_table = Table(spark, str(tmp_path), "id bigint, total bigint")
    total = F.sum("total").alias("total")
    totals = merged.MergedTable(base_table, lambda df: df.groupBy("id").agg(total))
    base_table.append(spark.range(50_000).withColumn("total", lit(1)))
    large_load_files = set(totals.read().inputFiles())
    for _ in range(4):
        base_table.append(spark.range(2).withColumn("total", lit(10)))
        totals.compact()
    assert to_sorted_tuples(totals.read().where("id < 3")) == [(0, 41), (1, 41), (2, 1)]
    assert len(base_table.receipt().folders) == 2
    assert large_load_files < set(totals.read().inputFiles())


def test_scratch_storage_uses_configured_checkpoint_dir(spark, tmp_path):
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with settings(spark, allow_core_confs), settings(
        spark, {"spark.checkpoint.dir": str(tmp_path)}
    ):
        assert ids(materialize(spark.range(2))) == [0, 1]
    assert list_parquet_files(tmp_path)


def test_scratch_storage_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "step")


def test_temporary_copies_are_deleted_on_context_exit(spark):
    with short_lived_copies(spark) as materialize_temp:
        (file,) = materialize_temp(spark.range(1, numPartitions=1)).inputFiles()
        assert filesystem.exists(spark, file)
    assert not filesystem.exists(spark, file)
