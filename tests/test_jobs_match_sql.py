"""Tests that every job with a SQL equivalent matches it and uses a scalable physical plan."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from bolsamart.operators import joins
from bolsamart.operators.slices import SLICE_ROWS_SETTING
from bolsamart.plans.catalog import JOBS
from bolsamart.plans.equivalents import has_sql_equivalent
from bolsamart.scratch import materialize
from tests.support import assert_same_rows, run_sql_equivalent, settings

JOBS_WITH_SQL_EQUIVALENT = [name for name in JOBS if has_sql_equivalent(name)]
# Together, these jobs read every column of every input table.
READER_JOBS = [
    "extract_fundamentals_pages",
    "extract_quote_payloads",
    "upsert_user_trade_files",
    "silver_users",
    "silver_quotes",
    "silver_fundamentals",
    "gold_fact_opportunities",
    "gold_fact_trades",
]

# Results must not depend on the session time zone, slice size or salting granularity.
EDGE_CASE_SETTINGS = {
    "spark.sql.session.timeZone": "Pacific/Kiritimati",
    SLICE_ROWS_SETTING: "40",
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def assert_scalable(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan], plan


def check(spark, name, data_dir):
    actual_df = JOBS[name](spark, data_dir)
    expected = run_sql_equivalent(data_dir, name)
    assert expected.num_rows > 0
    assert_same_rows(actual_df, expected)
    assert_scalable(actual_df)


@pytest.fixture(scope="module", autouse=True)
def checked_writes():
    """Check write plans too, since a job that writes a table returns only a scan of it."""
    original_write = DataFrameWriter.parquet

    def check_and_write(writer, *args, **kwargs):
        assert_scalable(writer._df)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield


def run_selected(request, spark, data_dir):
    """Run the cases that use the calling fixture concurrently, as each leaves most cores idle."""
    selected_tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    job_names = [item.callspec.params["name"] for item in selected_tests]
    with (
        pytest.MonkeyPatch.context() as monkeypatch,
        settings(spark, EDGE_CASE_SETTINGS),
        ThreadPoolExecutor(4) as pool,
    ):
        monkeypatch.setattr(joins, "SAMPLED_SHARE", 0.5)
        monkeypatch.setattr(joins, "ROWS_PER_SALT", 4)
        return {name: pool.submit(check, spark, name, data_dir) for name in job_names}


@pytest.fixture(scope="module")
def on_odd_tables(request, spark, odd_dir):
    return run_selected(request, spark, odd_dir)


@pytest.fixture(scope="module")
def on_sample_tables(request, spark, data_root):
    return run_selected(request, spark, str(data_root / "sf0.001"))


@pytest.mark.parametrize("name", JOBS_WITH_SQL_EQUIVALENT)
def test_job_matches_sql_on_edge_case_tables(on_odd_tables, name):
    on_odd_tables[name].result()


@pytest.mark.parametrize("name", READER_JOBS)
def test_job_matches_sql_on_sample_tables(on_sample_tables, name):
    on_sample_tables[name].result()


def test_detects_cross_join_in_write_plan(spark):
    with pytest.raises(AssertionError):
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))
