"""Tests that bulk reads of per-user partitions match Spark's native reader."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq

from bolsamart.plans.extract import extract_workbook_trades
from bolsamart.storage.small_folders import SmallFolders
from tests.support import (
    jan,
    get_physical_plan,
    to_sorted_tuples,
    make_user,
    write_inputs,
)

SCHEMA = "number int, owner bigint, day date, note string"


def test_bulk_read_matches_spark_reader(spark, tmp_path):
    folders = SmallFolders(spark, str(tmp_path / "users"), SCHEMA, "owner")
    assert to_sorted_tuples(folders.read_all()) == []
    folders.replace(spark.createDataFrame([], SCHEMA))
    assert to_sorted_tuples(folders.read_all()) == []
    rows = [(1, owner, date(1500, 3, 1), "ação") for owner in (None, -1, 2, 3, 2**40)]
    rows += [(number, 4, None, str(number)) for number in range(12_000)]
    folders.replace(spark.createDataFrame(rows, SCHEMA))
    folders.replace(spark.createDataFrame([(2, 2, jan(2), None)], SCHEMA))
    folders.empty(3)
    mismatched_schema_table = pa.table({"extra": [1], "note": ["by another tool"]})
    pq.write_table(mismatched_schema_table, tmp_path / "users/owner=-1/more.parquet")
    assert folders.read_all().schema == folders.read().schema
    bulk_rows = folders.read_all().collect()
    spark_rows = folders.read().collect()
    assert sorted(bulk_rows, key=repr) == sorted(spark_rows, key=repr)
    assert len(bulk_rows) == 12_005


def test_workbook_extraction_uses_bulk_read(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        bronze_users=[make_user(1, "Ana"), make_user(2, "Rui")],
        workbook_sheets=[
            {"usuario_id": user_id, "content": f"ticker\nT{user_id}"}
            for user_id in (1, 2, 3)
        ],
    )
    trades = extract_workbook_trades(spark, data_dir)
    assert "MapInArrow" in get_physical_plan(trades) and not trades.inputFiles()
    assert to_sorted_tuples(trades, "usuario_id", "row_no", "ticker") == [
        (1, 1, "T1"),
        (2, 1, "T2"),
    ]
