"""Ledger upserts have low per-user overhead and avoid shuffling stored trades."""

import pyarrow.parquet as pq
import pytest

from bolsamart.plans.extract import upsert_user_trade_files
from bolsamart.warehouse import bronze, ledgers
from tests.support import (
    list_parquet_files,
    jan,
    get_physical_plan,
    settings,
    trade,
    to_sorted_tuples,
    make_user,
    write_inputs,
)

SHEETS_SCHEMA = "usuario_id bigint, content string"


@pytest.mark.parametrize("has_many_users", [False, True])
def test_upsert_shuffles_only_above_broadcast_limit(
    spark, tmp_path, monkeypatch, has_many_users
):
    if has_many_users:
        monkeypatch.setattr(ledgers, "MAX_BROADCAST_USERS", 0)
    data_dir = write_inputs(
        tmp_path,
        bronze_users=[make_user(1, "Ana")],
        bronze_trades=[trade(user_id, "OLD", jan(2), 1) for user_id in (1, 1, 2)],
        workbook_sheets=[{"usuario_id": 1, "content": "ticker\nNEW"}],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        upserted_df = upsert_user_trade_files(spark, data_dir)
        assert ("hashpartitioning" in get_physical_plan(upserted_df)) == has_many_users
        assert to_sorted_tuples(upserted_df, "usuario_id", "row_no", "ticker") == [
            (1, 1, "NEW"),
            (2, 1, "OLD"),
        ]


def test_user_file_has_no_dictionary_pages_or_statistics(spark, warehouse):
    bronze.land_sheets(
        warehouse, spark.createDataFrame([(1, "ticker\nA")], SHEETS_SCHEMA), jan(9)
    )
    [file] = list_parquet_files(warehouse.sheets.path)
    column_chunks = pq.read_metadata(file).row_group(0).to_dict()["columns"]
    assert not any(
        chunk["has_dictionary_page"] or chunk["is_stats_set"] for chunk in column_chunks
    )


def test_partially_written_partition_is_ignored_then_overwritten(
    spark, tmp_path, warehouse
):
    partition_dir = tmp_path / "warehouse/bronze/sheets/usuario_id=1"
    partition_dir.mkdir(parents=True)
    # Simulate an interrupted write with a synthetic truncated file.
    (partition_dir / ".draft").write_bytes(b"PAR1")
    assert to_sorted_tuples(bronze.sheet_trades(warehouse)) == []
    bronze.land_sheets(
        warehouse, spark.createDataFrame([(1, "ticker\nA")], SHEETS_SCHEMA), jan(9)
    )
    assert to_sorted_tuples(bronze.sheet_trades(warehouse), "usuario_id", "ticker") == [
        (1, "A")
    ]
    assert not (partition_dir / ".draft").exists()
