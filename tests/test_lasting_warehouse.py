"""Incremental runs on a persistent warehouse process only new data and lose no records."""

import json
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from bolsamart import cli, filesystem
from bolsamart.plans import extract, gold, runs
from bolsamart.warehouse import bronze, changes, market, silver
from bolsamart.warehouse.snapshots import normalize_landed_lines
from tests.support import (
    list_parquet_files,
    make_fetch,
    make_fundamentals_row,
    html_table,
    make_inputs,
    jan,
    make_quote,
    trade,
    to_sorted_tuples,
    make_user,
)


def page(fetch_id, day, *tickers, **request):
    return make_fetch(
        fetch_id, day, html=html_table(["Papel"], *zip(tickers)), **request
    )


def payload(fetch_id, day, **closes):
    stocks = [{"stock": stock, "close": close} for stock, close in closes.items()]
    return make_fetch(fetch_id, day, body=json.dumps({"stocks": stocks}))


def test_market_refresh_parses_loads_and_rewrites_incrementally(
    spark, tmp_path, warehouse, monkeypatch
):
    parsed_fetch_ids = []
    original_parse = bronze.parse_pages

    def spy_parse_pages(pages):
        parsed_fetch_ids.append(
            [fetch_id for (fetch_id,) in to_sorted_tuples(pages, "fetch_id")]
        )
        return original_parse(pages)

    def refresh(**new_inputs):
        data_dir = make_inputs(spark, tmp_path, **new_inputs).folder
        fact_df = runs.refresh_market(spark, data_dir, warehouse.root)
        return to_sorted_tuples(fact_df, "id", "ticker", "acao_id", "cotacao")

    monkeypatch.setattr(bronze, "parse_pages", spy_parse_pages)
    initial_rows = [(1, "A", None, None), (2, "A", None, None), (3, None, None, None)]
    assert (
        refresh(fundamentals_pages=[page(5, jan(2), "A"), page(6, jan(3), "A", "")])
        == initial_rows
    )
    files_before = list_parquet_files(warehouse.root)
    assert (
        refresh() == initial_rows and list_parquet_files(warehouse.root) == files_before
    )

    # Corrupt a partition that gets no new fetch, so the run fails if it reads it.
    (corrupt_file,) = list_parquet_files(
        f"{warehouse.root}/bronze/fundamentals/extracted_date={jan(2)}"
    )
    corrupt_file.write_text("not Parquet")
    late_pages = [page(1, jan(3), "A", "B", "B", page_no=2), page(7, jan(6), "C")]
    assert refresh(
        fundamentals_pages=late_pages, quote_payloads=[payload(1, jan(2), A=7)]
    ) == [
        (1, "A", 1, 7),
        *initial_rows[1:],
        *(
            (key, ticker, None, None)
            for key, ticker in enumerate([None, "B", "B", "C"], start=4)
        ),
    ]
    assert parsed_fetch_ids == [[5, 6], [1, 6, 7]]
    silver_files = {path for path in files_before if "silver" in path.parts}
    assert {*silver_files, corrupt_file} < list_parquet_files(warehouse.root)
    assert to_sorted_tuples(
        warehouse.sql("SELECT dia FROM dim_tempo WHERE ano = 2025")
    ) == [(1,), (2,), (3,), (6,)]


def test_market_tables_are_empty_without_fetches(warehouse):
    market.transform_fetches(warehouse)
    assert warehouse.sql("SELECT * FROM fact_indicadores").collect() == []


def test_trades_landed_after_daily_run_are_loaded_into_fact_table(
    spark, tmp_path, warehouse
):
    inputs = make_inputs(
        spark,
        tmp_path,
        bronze_trades=[trade(2, "A", jan(2), 1), trade(3, "B", jan(2), 1)],
    )
    runs.daily_run(spark, inputs.folder, root=warehouse.root)
    make_inputs(
        spark,
        tmp_path,
        bronze_trades=[trade(2, "C", jan(3), 1), trade(1, "D", jan(3), 1)],
    )
    runs.transform_warehouse(spark, inputs.folder, root=warehouse.root)
    actual = to_sorted_tuples(
        spark.table("gold.fact_negociacoes"), "id", "usuario_id", "ticker"
    )
    assert actual == [(1, 1, "D"), (2, 2, "A"), (3, 2, "C"), (4, 3, "B")]

    files_before = list_parquet_files(warehouse.root)
    result_df = gold.adhoc_star_query(
        spark, inputs.folder, "SELECT count(*) FROM dim_tipo", warehouse.root
    )
    assert (
        to_sorted_tuples(result_df) == [(1,)]
        and list_parquet_files(warehouse.root) == files_before
    )


def test_reimporting_updated_daily_file_inserts_missing_tickers(
    spark, tmp_path, warehouse
):
    inputs = make_inputs(spark, tmp_path)
    daily_file = tmp_path / "loose" / f"{jan(2)}.parquet"
    daily_file.parent.mkdir()
    for minute, closes in [
        (0, {"AAA": 1.0}),
        (1, {"AAA": 2.0, "BBB": 3.0}),
        (1, {"AAA": 2.0, "BBB": 3.0}),
    ]:
        pq.write_table(
            pa.table({"stock": list(closes), "close": list(closes.values())}),
            daily_file,
        )
        os.utime(daily_file, (1_750_000_000 + 60 * minute,) * 2)
        table_path = f"{inputs.folder}/bronze_quotes.parquet"
        cli.main(["import", "quotes", str(daily_file.parent), "--output", table_path])
        silver.load_snapshots(
            warehouse, "quotes", normalize_landed_lines(inputs.quotes)
        )
    assert to_sorted_tuples(inputs.quotes, "line_id", "close") == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]
    assert to_sorted_tuples(
        warehouse.silver("quotes").read(), "id", "ticker", "close"
    ) == [(1, "AAA", 1), (2, "BBB", 3)]


def test_date_dimension_appends_only_new_dates(spark, tmp_path, warehouse):
    files_per_run = []
    for new_quotes in ([make_quote("A", jan(2))], [], [make_quote("A", jan(9))]):
        data_dir = make_inputs(spark, tmp_path, bronze_quotes=new_quotes).folder
        dates_df = gold.gold_dim_date(spark, data_dir, warehouse.root)
        files_per_run.append(set(dates_df.inputFiles()))
    assert files_per_run[0] == files_per_run[1] < files_per_run[2]
    assert to_sorted_tuples(dates_df.where("ano = 2025"), "id", "dia") == [
        (5480, 1),
        (5481, 2),
        (5482, 9),
    ]


def test_ledger_change_feed_is_idempotent_per_run_date(spark, tmp_path, warehouse):
    sheets = [{"usuario_id": 1, "content": "ticker\nA"}]
    data_dir = make_inputs(
        spark, tmp_path, workbook_sheets=sheets, bronze_users=[make_user(1)]
    ).folder
    for day in (2, 2, 3):
        extract.ledger_change_feed(spark, data_dir, jan(day), warehouse.root)
    assert to_sorted_tuples(
        changes.change_log_table(warehouse).read(), "run_date", "ticker"
    ) == [(jan(2), "A"), (jan(3), "A")]


def find_files_with_ticker(root, ticker):
    """Return the trade files that contain the ticker, across all layers and versions."""
    trade_files = (
        path
        for path in list_parquet_files(root)
        if "quantidade" in pq.read_schema(path).names
    )
    return {
        path
        for path in trade_files
        if ticker in pq.ParquetFile(path).read()["ticker"].to_pylist()
    }


def test_erasure_purges_departed_users_from_all_files(
    spark, tmp_path, warehouse, monkeypatch, caplog
):
    tables = {
        "bronze_trades": [
            trade(1, "GONE", jan(2), 1),
            trade(2, "KEPT", jan(2), 1),
            trade(3, "GONE", jan(2), 1),
        ],
        "bronze_fundamentals": [make_fundamentals_row("KEPT", jan(2))],
        "workbook_sheets": [
            {"usuario_id": 1, "content": "ticker\nGONE\nGONE"},
            {"usuario_id": 2, "content": "ticker\nKEPT"},
        ],
    }
    initial_inputs = make_inputs(
        spark,
        tmp_path / "before",
        bronze_users=[make_user(1), make_user(2), make_user(3)],
        **tables,
    )
    updated_inputs = make_inputs(
        spark, tmp_path / "after", bronze_users=[make_user(2), make_user(2)], **tables
    )
    runs.daily_run(spark, initial_inputs.folder, root=warehouse.root)
    retained_rows = to_sorted_tuples(
        warehouse.gold("fact_negociacoes").read().where("usuario_id = 2")
    )

    audit_df = runs.erase_departed_users(spark, updated_inputs.folder, warehouse.root)
    assert to_sorted_tuples(audit_df.where("store = 'export'").drop("store")) == [
        (1, True, 1, 0, None, None),
        (2, False, 1, 1, 3, 3),
        (3, True, 1, 0, None, None),
    ]
    assert to_sorted_tuples(audit_df.where("NOT departed"), "rows_after") == [(1,)] * 4
    assert not find_files_with_ticker(warehouse.root, "GONE")
    assert to_sorted_tuples(spark.table("gold.fact_negociacoes")) == retained_rows

    files_before = list_parquet_files(warehouse.root)
    null_user_inputs = make_inputs(
        spark, tmp_path / "failed", bronze_users=[make_user(None)], **tables
    )
    for inputs in (updated_inputs, null_user_inputs):
        runs.erase_departed_users(spark, inputs.folder, warehouse.root)
    assert list_parquet_files(warehouse.root) == files_before
    silver.load_trades(warehouse, updated_inputs.trades)
    assert not find_files_with_ticker(warehouse.root, "GONE")

    # A later application is not allowed to delete this one's files, so it logs their paths instead.
    monkeypatch.setattr(filesystem, "_made_by_this_application", set())
    later_inputs = make_inputs(
        spark, tmp_path / "later", bronze_users=[make_user(9)], **tables
    )
    audit_df = runs.erase_departed_users(spark, later_inputs.folder, warehouse.root)
    assert audit_df.where("rows_after > 0").isEmpty()
    leftover_files = find_files_with_ticker(warehouse.root, "KEPT")
    assert leftover_files and all(
        str(Path(path).parent) in caplog.text for path in leftover_files
    )
