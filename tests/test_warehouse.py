"""Tests for the load steps of each warehouse layer, using small datasets with known results."""

from datetime import date
from itertools import product
from pathlib import Path

import pytest

from bolsamart.functions.screen import VALUE_SCREEN, with_thresholds
from bolsamart.operators.constraints import ConstraintError
from bolsamart.operators.days import days_to_dataframe
from bolsamart.plans import gold, quality
from bolsamart.session import run_concurrently
from bolsamart.storage import merged
from bolsamart.warehouse import bronze, calendar, silver
from bolsamart.warehouse.layout import Warehouse
from bolsamart.warehouse.ledgers import LedgerStore
from bolsamart.warehouse.snapshots import normalize_landed_lines
from tests.support import (
    list_parquet_files,
    make_fetch,
    make_fundamentals_row,
    html_table,
    make_inputs,
    jan,
    get_physical_plan,
    make_quote,
    settings,
    trade,
    to_sorted_tuples,
    make_user,
    write_inputs,
)


def page(fetch_id, day, *tickers, **overrides):
    return make_fetch(
        fetch_id, day, html=html_table(["Papel"], *zip(tickers)), **overrides
    )


def test_reingestion_overwrites_only_extracted_date_partitions(
    spark, tmp_path, warehouse
):
    first_batch = [page(1, jan(2), "A"), page(2, jan(3), "B"), page(3, jan(4), "C")]
    second_batch = [
        page(4, jan(2), "X", http_status=503),
        page(5, jan(3), "D"),
        page(6, jan(4)),
    ]
    pages_df = make_inputs(
        spark, tmp_path, fundamentals_pages=first_batch + second_batch
    ).pages
    bronze.land_pages(warehouse, pages_df.where("fetch_id <= 3"))
    bronze.land_pages(warehouse, pages_df.where("fetch_id > 3"))
    bronze_df = warehouse.bronze("fundamentals").read()
    assert to_sorted_tuples(bronze_df, "extracted_date", "papel") == [
        (jan(2), "A"),
        (jan(3), "D"),
    ]
    report_df = warehouse.read_report("unusable_fundamentals_fetches")
    assert to_sorted_tuples(report_df, "fetch_id", "problem") == [(4, "failed_request")]
    single_day_df = bronze_df.where(bronze_df.extracted_date == jan(3))
    assert "PartitionFilters: [isnotnull(extracted_date" in get_physical_plan(
        single_day_df
    )


def ingest_sheets(warehouse, sheets, day=9):
    sheets_df = warehouse.spark.createDataFrame(
        sheets.items(), "usuario_id bigint, content string"
    )
    bronze.land_sheets(warehouse, sheets_df, jan(day))
    return bronze.sheet_trades(warehouse)


def test_user_partitions_persist_and_are_overwritten_independently(warehouse):
    ingest_sheets(
        warehouse, {1: "quantidade\n5\ncem", 2: "quantidade\n6", 3: "quantidade\n7"}
    )
    assert to_sorted_tuples(warehouse.read_report("unreadable_sheet_cells")) == [
        (1, 2, "quantidade", "cem")
    ]
    original_files = list_parquet_files(f"{warehouse.sheets.path}/usuario_id=1")
    ingest_sheets(warehouse, {2: "quantidade\n8"})
    trades_df = ingest_sheets(
        warehouse, {3: "quantidade", 2**40: "quantidade\n9"}, day=10
    )
    assert to_sorted_tuples(trades_df, "usuario_id", "quantidade") == [
        (1, 5),
        (1, None),
        (2, 8),
        (2**40, 9),
    ]
    assert original_files and original_files < list_parquet_files(warehouse.sheets.path)


def test_writes_one_partition_per_user_for_thousands_of_sheets(warehouse):
    trades_df = ingest_sheets(warehouse, dict.fromkeys(range(2001), "quantidade\n1"))
    assert len({path.split("/")[-2] for path in trades_df.inputFiles()}) == 2001


def test_user_partition_scan_limits_task_count(spark, warehouse):
    max_tasks = max(spark.sparkContext.defaultParallelism, 4)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4MB"}):
        trades_df = ingest_sheets(
            warehouse, dict.fromkeys(range(10 * max_tasks), "quantidade\n1")
        )
        assert trades_df.rdd.getNumPartitions() <= max_tasks
    assert trades_df.count() == 10 * max_tasks
    assert "PartitionFilters: [isnotnull(usuario_id" in get_physical_plan(
        trades_df.where("usuario_id = 3")
    )


def test_new_and_replaced_sheets_keep_all_rows_across_arrow_batches(spark, warehouse):
    def make_sheet(*quantities):
        return "\n".join(["quantidade", *map(str, quantities)])

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        ingest_sheets(warehouse, dict.fromkeys(range(-10, 10), make_sheet(1, 2, 3, 4)))
        trades_df = ingest_sheets(
            warehouse, dict.fromkeys(range(20), make_sheet(*range(5, 12)))
        )
    assert to_sorted_tuples(trades_df, "usuario_id", "quantidade") == [
        *product(range(-10, 0), range(1, 5)),
        *product(range(20), range(5, 12)),
    ]
    new_partition_dir = Path(warehouse.sheets.path, "usuario_id=19")
    assert [file.suffix for file in new_partition_dir.iterdir()] == [".parquet"]


def test_user_partition_listing_limits_task_count(spark, warehouse):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    max_tasks = max(sc.defaultParallelism, 4)
    ingest_sheets(warehouse, dict.fromkeys(range(10 * max_tasks), "quantidade\n1"))

    def list_partitions():
        sc.setJobGroup("listing", "list the users' folders")
        bronze.sheet_trades(warehouse)

    run_concurrently(spark, list_partitions)
    assert bronze.sheet_trades(warehouse).count() == 10 * max_tasks
    [job] = map(tracker.getJobInfo, tracker.getJobIdsForGroup("listing"))
    assert [tracker.getStageInfo(stage_id).numTasks for stage_id in job.stageIds] == [
        max_tasks
    ]


def test_sheets_replace_entire_ledgers_on_every_load(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr(merged, "MAX_LOADS", 2)
    inputs = make_inputs(
        spark,
        tmp_path,
        bronze_trades=[trade(user_id, "OLD", jan(2), 1) for user_id in (1, 1, 2, 3)],
        workbook_sheets=[
            {"usuario_id": 1, "content": "ticker\nNEW"},
            {"usuario_id": 2, "content": "ticker\n"},
        ],
    )
    ledgers = LedgerStore(warehouse)
    for _ in range(3):
        ledgers.take_in_landed(inputs.trades)
        bronze.land_sheets(warehouse, inputs.sheets, jan(9))
        stored_rows = to_sorted_tuples(
            ledgers.lines(), "usuario_id", "row_no", "ticker"
        )
        assert stored_rows == [(1, 1, "NEW"), (3, 1, "OLD")]
        assert to_sorted_tuples(ledgers.numbered_lines(), "id", "ticker") == [
            (1, "NEW"),
            (2, "OLD"),
        ]


def test_newly_landed_ledger_replaces_only_older_sheets(spark, tmp_path, warehouse):
    ledgers = LedgerStore(warehouse)
    ledgers.take_in_landed(
        make_inputs(spark, tmp_path, bronze_trades=[trade(3, "A", None, 1)]).trades
    )
    ingest_sheets(warehouse, {1: "ticker\nSHEET"}, day=30)
    ingest_sheets(warehouse, {2: "ticker\nSHEET"}, day=31)
    jan_31_batch = [trade(user_id, "LANDED", None, 1) for user_id in (1, 2)]
    ledgers.take_in_landed(
        make_inputs(spark, tmp_path, bronze_trades=jan_31_batch).trades
    )
    assert to_sorted_tuples(ledgers.lines(), "usuario_id", "ticker") == [
        (1, "LANDED"),
        (2, "SHEET"),
        (3, "A"),
    ]


def test_calendar_appends_only_later_run_dates_until_backfilled(spark, warehouse):
    calendar_table = warehouse.silver("tempo")
    date_dim = warehouse.gold("dim_tempo")
    for day in (2, 5, 5, 4):
        calendar.extend_calendar(
            calendar_table, days_to_dataframe(spark, [jan(day)]), start=jan(1)
        )
    calendar.extend_date_dimension(date_dim, calendar_table.read())
    assert to_sorted_tuples(calendar_table.read()) == [
        (1, jan(1)),
        (2, jan(2)),
        (3, jan(5)),
    ]
    for _ in range(2):
        calendar.fill_gaps(calendar_table)
        calendar.extend_date_dimension(date_dim, calendar_table.read())
        assert to_sorted_tuples(date_dim.read(), "id", "dia") == [
            (1, 1),
            (2, 2),
            (3, 5),
            (4, 3),
            (5, 4),
        ]


def test_dates_have_iso_weeks_and_semesters(spark):
    dates_df = days_to_dataframe(
        spark, [date(2010, 1, 1), date(2010, 6, 30), date(2010, 7, 1)]
    )
    enriched_df = calendar.with_date_attributes(dates_df.toDF("data"))
    assert to_sorted_tuples(
        enriched_df, "data_str", "ano", "semana", "trimestre", "semestre"
    ) == [
        ("2010-01-01", 2010, 53, 1, 1),
        ("2010-06-30", 2010, 26, 2, 1),
        ("2010-07-01", 2010, 26, 3, 2),
    ]


def test_first_write_wins_and_each_file_is_loaded_once(spark, tmp_path, warehouse):
    first_batch = [
        make_quote("A", jan(2), 1.0),
        make_quote("A", jan(2), 2.0),
        make_quote(None, jan(2), 3.0),
    ]
    rerun_batch = [
        make_quote(ticker, jan(2), 4.0, run_no=2) for ticker in ("A", "B", None)
    ]
    for batch in (first_batch, rerun_batch, []):
        quotes_df = make_inputs(spark, tmp_path, bronze_quotes=batch).quotes
        silver.load_snapshots(warehouse, "quotes", normalize_landed_lines(quotes_df))
    assert to_sorted_tuples(
        warehouse.silver("quotes").read(), "id", "ticker", "close"
    ) == [
        (1, "A", 1),
        (2, "A", 2),
        (3, None, 3),
        (4, "B", 4),
        (5, None, 4),
    ]


def test_late_arriving_earlier_run_does_not_overwrite_existing_row(
    spark, tmp_path, warehouse
):
    for quote in (
        make_quote("A", jan(2), 2.0, run_no=2),
        make_quote("A", jan(2), 1.0, run_no=1),
    ):
        quotes_df = make_inputs(spark, tmp_path, bronze_quotes=[quote]).quotes
        silver.load_snapshots(warehouse, "quotes", normalize_landed_lines(quotes_df))
    assert to_sorted_tuples(warehouse.silver("quotes").read(), "id", "close") == [
        (1, 2)
    ]


def test_unparseable_percentages_are_reported_or_raise_in_strict_mode(
    spark, tmp_path, warehouse
):
    inputs = make_inputs(
        spark,
        tmp_path,
        bronze_fundamentals=[make_fundamentals_row("A", jan(2), roe="n/d")],
    )
    lines_df = normalize_landed_lines(inputs.fundamentals)
    silver_table = warehouse.silver("fundamentals")
    with pytest.raises(ConstraintError, match="n/d"):
        quality.cast_reject_report(spark, inputs.folder, strict=True)
    with pytest.raises(ConstraintError, match="n/d"):
        silver.load_snapshots(warehouse, "fundamentals", lines_df, strict=True)
    assert silver_table.read().count() == 0
    silver.load_snapshots(warehouse, "fundamentals", lines_df)
    assert to_sorted_tuples(silver_table.read(), "ticker", "roe") == [("A", None)]
    report_df = warehouse.read_report("suspect_fundamentals_cells")
    assert to_sorted_tuples(report_df, "column_name", "raw_value") == [("roe", "n/d")]


def test_user_key_violations_are_quarantined_or_raise_in_strict_mode(
    spark, tmp_path, warehouse
):
    # The email addresses are synthetic test data.
    users = [
        make_user(1),
        make_user(2),
        make_user(3, email="a@example.org"),
        make_user(None, email="a@example.org"),
    ]
    inputs = make_inputs(
        spark, tmp_path, bronze_users=[*users, make_user(4), make_user(4)]
    )
    silver.load_users(warehouse, inputs.users)
    with pytest.raises(ConstraintError, match="duplicate_email"):
        quality.user_key_violations(spark, inputs.folder, strict=True)
    with pytest.raises(ConstraintError, match="duplicate_id"):
        silver.load_users(warehouse, inputs.users.where("id > 1"), strict=True)
    assert to_sorted_tuples(warehouse.silver("usuarios").read(), "id") == [(1,), (2,)]
    assert to_sorted_tuples(
        warehouse.read_report("rejected_users"), "id", "reason"
    ) == [
        (3, "duplicate_email"),
        (4, "duplicate_id"),
        (4, "duplicate_id"),
        (None, "null_id,duplicate_email"),
    ]


def test_opportunities_pass_all_screen_rules_and_are_deduplicated(spark, tmp_path):
    fundamentals = [
        make_fundamentals_row("SAME", jan(2)),
        make_fundamentals_row("ON_THRESHOLD", jan(2), roic="10,00%"),
        make_fundamentals_row("JUST_ABOVE", jan(2), roic="10,01%"),
        make_fundamentals_row("NO_METRIC", jan(2), p_l=None),
        make_fundamentals_row("QUOTED", jan(2), cotacao=None),
        make_fundamentals_row("QUOTED_LATER", jan(2), cotacao=None),
        make_fundamentals_row("ZERO_PRICE", jan(2), cotacao=0.0),
        make_fundamentals_row("SAME", jan(3)),
        make_fundamentals_row("SAME", jan(4), cotacao=11.0),
    ]
    quotes = [
        make_quote("QUOTED", jan(2), 12.5),
        make_quote("ZERO_PRICE", jan(2)),
        make_quote("QUOTED_LATER", jan(3)),
    ]
    data_dir = write_inputs(
        tmp_path, bronze_fundamentals=fundamentals, bronze_quotes=quotes
    )
    assert to_sorted_tuples(
        gold.gold_fact_opportunities(spark, data_dir), "id", "ticker", "cotacao"
    ) == [
        (1, "SAME", 10),
        (3, "JUST_ABOVE", 10),
        (5, "QUOTED", 12.5),
        (9, "SAME", 11),
    ]
    higher_price_screen = with_thresholds(VALUE_SCREEN, cotacao=11)
    assert to_sorted_tuples(
        gold.screen_filter(spark, data_dir, higher_price_screen), "ticker"
    ) == [("QUOTED",)]


def test_temporary_warehouses_can_register_concurrently(spark):
    run_concurrently(spark, *(Warehouse.temporary(spark).register for _ in range(8)))
    assert spark.table("trial_gold.dim_tipo").count() == 0


def test_threshold_override_requires_existing_rule():
    with pytest.raises(ValueError, match="psr"):
        with_thresholds(VALUE_SCREEN, psr=1)


def test_trade_facts_use_signed_quantities_and_same_day_prices_only(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        bronze_fundamentals=[
            make_fundamentals_row("A", jan(2)),
            make_fundamentals_row("A", jan(2), cotacao=99.0),
        ],
        bronze_trades=[
            trade(1, "A", jan(2), -5),
            trade(1, "A", jan(2), 5, tipo_negociacao=None),
            trade(1, "A", jan(1), 5),
            trade(1, "A", jan(3), 5),
        ],
    )
    facts_df = gold.gold_fact_trades(spark, data_dir)
    assert to_sorted_tuples(
        facts_df, "id", "quantidade", "valor_total", "tempo_id", "tipo_id"
    ) == [
        (1, -5, 50, 5481, 2),
        (2, 5, 50, 5481, None),
        (3, 5, None, 5480, 1),
        (4, 5, None, None, 1),
    ]
