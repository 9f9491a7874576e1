"""Tests that warehouse steps keep storage, shuffle and memory usage low relative to row count."""

from bolsamart.analytics import taxes
from bolsamart.operators import joins
from bolsamart.operators.constraints import summarize_key
from bolsamart.operators.slices import choose_slice_count
from bolsamart.plans import runs
from bolsamart.storage.table import Table
from bolsamart.warehouse import erasure, facts, gold, shortcuts, snapshots
from tests.support import (
    list_parquet_files,
    make_fundamentals_row,
    make_inputs,
    jan,
    get_physical_plan,
    make_quote,
    trade,
    to_sorted_tuples,
    make_user,
    write_inputs,
)


def record_calls(monkeypatch, module, func_name):
    calls, original = [], getattr(module, func_name)

    def spy(*args, **kwargs):
        calls.append(args)
        return original(*args, **kwargs)

    monkeypatch.setattr(module, func_name, spy)
    return calls


def get_stored_bytes(directory):
    return sum(file.stat().st_size for file in list_parquet_files(directory))


def test_dense_ids_use_less_than_one_byte_per_row(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id bigint", primary_key="id")
    table.replace(spark.range(100_000, numPartitions=1))
    assert table.receipt().max_id == 99_999
    assert get_stored_bytes(tmp_path) < 100_000


def test_erasure_joins_tables_only_to_departed_users(spark, tmp_path, monkeypatch):
    lookup_calls = record_calls(monkeypatch, erasure, "salted_lookup")
    data_dir = write_inputs(
        tmp_path,
        bronze_users=[make_user(1, "Ana"), make_user(2, "Rui")],
        bronze_trades=[trade(user_id, "A", jan(2), 1) for user_id in (1, 2, 3)],
    )
    audit_df = runs.erase_departed_users(spark, data_dir)
    assert set(to_sorted_tuples(audit_df, "usuario_id", "rows_after")) == {
        (1, 1),
        (2, 1),
        (3, 0),
    }
    assert [to_sorted_tuples(call[1]) for call in lookup_calls] == [[(3,)]] * 3


def test_exports_are_compact_and_key_counts_are_exact(spark, tmp_path):
    ids_df = spark.range(100_000, numPartitions=1)
    exported_df = gold.export(ids_df.union(ids_df.limit(7)), str(tmp_path))
    assert get_stored_bytes(tmp_path) < 200_000
    assert to_sorted_tuples(summarize_key(exported_df, "id")) == [
        (100_000, 100_007, 0, 99_999)
    ]
    assert to_sorted_tuples(summarize_key(exported_df.limit(0), "id")) == [
        (0, 0, None, None)
    ]


def test_snapshot_columns_are_cast_before_shuffle(spark, tmp_path, monkeypatch):
    dense_id_calls = record_calls(monkeypatch, snapshots, "with_dense_ids_by_day")
    inputs = make_inputs(
        spark,
        tmp_path,
        bronze_fundamentals=[make_fundamentals_row("A", jan(2), roic="50%")],
    )
    lines_df = snapshots.normalize_landed_lines(inputs.fundamentals)
    silver_df = snapshots.FirstWrites.of(
        lines_df, snapshots.count_lines_per_file(lines_df)
    ).silver_rows("fundamentals")
    assert to_sorted_tuples(silver_df, "id", "cotacao", "roic") == [(1, 10, 0.5)]
    shuffle_dtypes = dict(dense_id_calls[0][0].dtypes)
    assert shuffle_dtypes["cotacao"] == shuffle_dtypes["roic"] == "float"


def test_only_trades_without_execution_price_are_joined_to_quotes(
    spark, tmp_path, monkeypatch
):
    as_of_join_calls = record_calls(monkeypatch, taxes, "as_of_join")
    trades = [trade(user_id, "A", jan(2), 1) for user_id in (1, 2, 3, 4)]
    inputs = make_inputs(
        spark,
        tmp_path,
        bronze_trades=trades,
        bronze_quotes=[make_quote("A", jan(2), close=10.0)],
        trade_executions=[
            {"line_id": row["line_id"], "price": price, "fees": 1.0}
            for row, price in zip(trades, (12.0, 0.0, None))
        ],
    )
    priced_df = taxes.price_trades_with_fees(
        inputs.trades, inputs.executions, inputs.quotes, inputs.fundamentals
    )
    actual = to_sorted_tuples(priced_df, "usuario_id", "price", "fees")
    assert actual == [(1, 12, 1), (2, 10, 1), (3, 10, 1), (4, 10, 0)]
    assert to_sorted_tuples(as_of_join_calls[0][0], "usuario_id") == [(2,), (3,), (4,)]


def test_unskewed_positions_shuffle_once_and_hot_keys_are_preaggregated(
    spark, monkeypatch
):
    round_trip_legs = [(jan(2), 1.0, 0.0, 10.0, 0.0), (jan(3), 0.0, 1.0, 12.0, 0.0)]
    priced_df = spark.createDataFrame(
        [(user_id, "A", *leg) for user_id in [1, *[2] * 50] for leg in round_trip_legs],
        ["usuario_id", "ticker", "day", "bought", "sold", "price", "fees"],
    )
    unsalted_df = taxes.compute_disposals(priced_df)
    assert get_physical_plan(unsalted_df).count("Exchange") == 1
    monkeypatch.setattr(joins, "SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    salted_df = taxes.compute_disposals(priced_df)
    assert get_physical_plan(salted_df).count("Exchange") == 3
    assert to_sorted_tuples(salted_df) == to_sorted_tuples(unsalted_df)
    assert to_sorted_tuples(salted_df, "usuario_id", "gain") == [(1, 2), (2, 100)]


def test_indicators_are_not_shuffled_before_join_to_trades(
    spark, tmp_path, warehouse, monkeypatch
):
    lookup_calls = record_calls(monkeypatch, facts, "salted_lookup")
    prices = [("A", 1.0), ("A", 2.0), ("B", 3.0)]
    inputs = make_inputs(
        spark,
        tmp_path,
        bronze_fundamentals=[
            make_fundamentals_row(ticker, jan(2), cotacao=price)
            for ticker, price in prices
        ],
        bronze_trades=[trade(1, ticker, jan(2), 1) for ticker in "AB"],
    )
    shortcuts.build_trade_star(inputs, warehouse)
    assert to_sorted_tuples(
        warehouse.gold("fact_negociacoes").read(), "id", "cotacao"
    ) == [(1, 1), (2, 3)]
    assert "hashpartitioning" not in get_physical_plan(lookup_calls[0][1])


def test_slice_count_limits_each_sort_task_to_one_million_rows(spark):
    for row_count in (10**7, 10**8, 10**9, 10**10):
        assert row_count / choose_slice_count(spark, row_count) <= 10**6
