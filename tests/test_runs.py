"""End-to-end pipeline tests: backfills, incremental runs with failure recovery, and the CLI."""

from datetime import timedelta

import pytest

from bolsamart import cli
from bolsamart.plans.catalog import JOBS
from bolsamart.plans.equivalents import build_equivalent_sql
from bolsamart.plans.extract import DEFAULT_RUN_DATE
from bolsamart.plans.runs import daily_run, transform_warehouse
from bolsamart.sources.inputs import Inputs
from bolsamart.warehouse.gold import export
from bolsamart.warehouse.runs import Run
from bolsamart.warehouse.snapshots import PendingLoad
from tests.odd_tables import DAYS
from tests.support import (
    assert_same_rows,
    run_sql_equivalent,
    list_parquet_files,
    connect_duckdb,
    make_fundamentals_row,
    jan,
    to_sorted_tuples,
    write_inputs,
)

GOLD_JOBS = {
    "dim_tempo": "gold_dim_date",
    "dim_acoes": "gold_dim_assets",
    "dim_tipo": "gold_dim_trade_types",
    "dim_usuarios": "gold_dim_users",
    "fact_indicadores": "gold_fact_indicators",
    "fact_oportunidades": "gold_fact_opportunities",
    "fact_negociacoes": "gold_fact_trades",
}


@pytest.fixture(scope="module")
def expected_gold(odd_dir):
    """Build the expected gold tables in SQL, with fetches and sheets ingested last."""
    connection = connect_duckdb(odd_dir)

    def build_bronze_sql(job, order_by):
        return f"""
            SELECT * EXCLUDE (extracted_date, row_no), extracted_date::TIMESTAMP AS _extracted_date,
                   row_number() OVER (ORDER BY {order_by}, row_no) AS line_id
            FROM ({build_equivalent_sql(job)})"""

    bronze_queries = {
        table: f"""FROM {table} UNION ALL BY NAME
            SELECT * EXCLUDE (page_no), 1000 AS run_no FROM ({build_bronze_sql(job, "page_no")})"""
        for table, job in [
            ("bronze_fundamentals", "extract_fundamentals_pages"),
            ("bronze_quotes", "extract_quote_payloads"),
        ]
    }
    bronze_queries["bronze_trades"] = build_bronze_sql(
        "upsert_user_trade_files", "usuario_id"
    )
    for table, query in bronze_queries.items():
        connection.from_arrow(connection.sql(query).to_arrow_table()).create_view(table)
    return {
        name: connection.sql(build_equivalent_sql(job)).to_arrow_table()
        for name, job in GOLD_JOBS.items()
    }


def test_single_run_backfills_all_pending_days(spark, odd_dir, tmp_path, expected_gold):
    table_stats = daily_run(spark, odd_dir, root=str(tmp_path))
    assert to_sorted_tuples(table_stats) == sorted(
        (name, rows.num_rows, max(rows["id"].to_pylist()))
        for name, rows in expected_gold.items()
    )
    for name, expected in expected_gold.items():
        assert_same_rows(spark.read.parquet(str(tmp_path / "export" / name)), expected)

    # A subsequent transform preserves the rows ingested from fetches and sheets.
    rebuilt_stats = transform_warehouse(spark, odd_dir, root=str(tmp_path)).where(
        "layer = 'gold'"
    )
    assert to_sorted_tuples(rebuilt_stats.drop("layer")) == to_sorted_tuples(
        table_stats
    )


def test_extract_then_transform_matches_daily_run(
    spark, odd_dir, warehouse, expected_gold
):
    for name in (
        "extract_fundamentals_pages",
        "extract_quote_payloads",
        "extract_workbook_trades",
    ):
        JOBS[name](spark, odd_dir, root=warehouse.root)
    transform_warehouse(spark, odd_dir, root=warehouse.root)
    for name, expected in expected_gold.items():
        assert_same_rows(warehouse.gold(name).read(), expected)


def test_empty_input_exports_empty_gold_tables(spark, tmp_path):
    table_stats = daily_run(spark, write_inputs(tmp_path))
    assert to_sorted_tuples(table_stats) == [(name, 0, 0) for name in sorted(GOLD_JOBS)]


def test_incremental_runs_recover_from_crash(
    spark, odd_dir, warehouse, expected_gold, monkeypatch
):
    def run_pipeline(day_offset, **options):
        run_date = DAYS[-1] + timedelta(days=day_offset)
        pipeline = Run(Inputs(spark, odd_dir), warehouse, run_date, **options)
        return pipeline.extract_transform_export(f"{warehouse.root}/export")

    def crash_before_publishing_fundamentals(
        pending, original_append=PendingLoad.append
    ):
        if pending.source == "fundamentals":
            pending.history.stage(pending.new_rows().limit(2))
            raise OSError("stopped")
        original_append(pending)

    run_pipeline(0)
    initial_count = warehouse.silver("fundamentals").read().count()
    with monkeypatch.context() as patched, pytest.raises(OSError, match="stopped"):
        patched.setattr(PendingLoad, "append", crash_before_publishing_fundamentals)
        run_pipeline(1)
    assert warehouse.silver("fundamentals").read().count() == initial_count
    for name, exported in run_pipeline(4, since=DAYS[-1]).items():
        assert_same_rows(exported, expected_gold[name])


def test_transform_is_idempotent(spark, odd_dir, warehouse, capsys):
    path_args = ["--inputs", odd_dir, "--warehouse", warehouse.root]
    for _ in range(2):
        cli.main(["transform", *path_args, "--run-date", str(DEFAULT_RUN_DATE)])
    assert_same_rows(
        spark.table("silver.quotes"), run_sql_equivalent(odd_dir, "silver_quotes")
    )
    for name, job in GOLD_JOBS.items():
        assert_same_rows(spark.table(f"gold.{name}"), run_sql_equivalent(odd_dir, job))
    query = "SELECT min(data_str) FROM DIM_TEMPO JOIN silver_tempo USING (id)"
    cli.main(["sql", "--warehouse", warehouse.root, query])
    assert "2010-01-01" in capsys.readouterr().out


def test_cli_applies_run_date_threshold_and_gap_fill_options(tmp_path, warehouse):
    roic_by_day = {2: "12,00%", 5: "20,00%", 9: "30,00%"}
    fundamentals = [
        make_fundamentals_row("A", jan(day), roic=roic)
        for day, roic in roic_by_day.items()
    ]
    data_dir = write_inputs(tmp_path / "inputs", bronze_fundamentals=fundamentals)
    options = [
        "--run-date",
        str(jan(8)),
        "--threshold",
        "roic=0.15",
        "--fill-calendar-gaps",
    ]
    cli.main(
        ["transform", "--inputs", data_dir, "--warehouse", warehouse.root, *options]
    )
    assert to_sorted_tuples(warehouse.gold("fact_oportunidades").read(), "id") == [(2,)]
    days = warehouse.sql("SELECT dia FROM dim_tempo WHERE ano = 2025 ORDER BY id")
    assert [row.dia for row in days.collect()] == [1, 2, 5, 3, 4]


def test_cli_lists_and_runs_jobs_by_name(spark, odd_dir, tmp_path, capsys):
    cli.main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    output = str(tmp_path / "bars")
    cli.main(["job", "weekly_price_bars", "--inputs", odd_dir, "--output", output])
    assert_same_rows(
        spark.read.parquet(output), run_sql_equivalent(odd_dir, "weekly_price_bars")
    )


@pytest.mark.parametrize(
    "name",
    ["extract_quote_payloads", "quote_corrections_upsert", "dim_assets_stable_keys"],
)
def test_job_is_idempotent_on_persistent_warehouse(spark, odd_dir, warehouse, name):
    cli.main(["job", name, "--inputs", odd_dir, "--warehouse", warehouse.root])
    assert list_parquet_files(warehouse.root)
    assert_same_rows(
        JOBS[name](spark, odd_dir, root=warehouse.root),
        run_sql_equivalent(odd_dir, name),
    )


def test_cli_rejects_warehouse_option_for_report_jobs(odd_dir):
    with pytest.raises(SystemExit, match="--output"):
        cli.main(
            ["job", "screen_funnel", "--inputs", odd_dir, "--warehouse", "anywhere"]
        )


def test_cli_runs_stream_by_name(spark, odd_dir, warehouse):
    cli.main(
        ["stream", "positions", "--inputs", odd_dir, "--warehouse", warehouse.root]
    )
    job = cli.STREAMS["positions"](Inputs(spark, odd_dir), warehouse)
    assert_same_rows(job.read(), run_sql_equivalent(odd_dir, "stream_positions"))


def test_cli_imports_workbook_csv_files_as_input_tables(spark, tmp_path):
    (tmp_path / "5.csv").write_text("ticker\nAAAA3")
    (tmp_path / "usuarios.csv").write_text('id,nome,email\n5,"Silva, ""Ana""",\n')
    inputs = Inputs(spark, str(tmp_path / "inputs"))
    for kind, path, table in [
        ("sheets", tmp_path, "workbook_sheets"),
        ("users", tmp_path / "usuarios.csv", "bronze_users"),
    ]:
        cli.main(
            ["import", kind, str(path), "--output", f"{inputs.folder}/{table}.parquet"]
        )
    assert to_sorted_tuples(inputs.sheets) == [(5, "ticker\nAAAA3")]
    assert to_sorted_tuples(inputs.users, "id", "nome", "email") == [
        (5, 'Silva, "Ana"', None)
    ]


def test_export_overwrites_previous_export_but_not_unrelated_files(spark, tmp_path):
    export(spark.range(5), str(tmp_path))
    assert to_sorted_tuples(export(spark.range(1), str(tmp_path))) == [(0,)]
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        export(spark.range(2), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()
