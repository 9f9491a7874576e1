"""Tests that streaming results are unaffected by out-of-order data, restarts and replays."""

import random
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from bolsamart.storage import merged
from bolsamart.streaming import feeds, trading
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    run_sql_equivalent,
    make_fundamentals_row,
    make_inputs,
    jan,
    make_quote,
    trade,
    to_sorted_tuples,
    write_inputs,
)

STREAMS = {
    "stream_page_landing": (feeds.PageLanding, ["fundamentals_pages"]),
    "stream_quote_ingest": (feeds.QuoteIngest, ["bronze_quotes"]),
    "stream_latest_quote_board": (feeds.QuoteBoard, ["quote_payloads"]),
    "stream_positions": (trading.Positions, ["bronze_trades"]),
    "stream_weekly_trade_flows": (trading.WeeklyFlows, ["bronze_trades"]),
    "stream_trade_pricing": (trading.TradePricing, ["bronze_trades", "bronze_quotes"]),
}


@pytest.fixture
def inputs(spark, tmp_path):
    """Create empty input tables."""
    return make_inputs(spark, tmp_path)


def crash_before_commit(job):
    """Run a micro-batch that is written but never committed, so that Spark will replay it."""

    class CrashingJob(type(job)):
        def store(self, batch, batch_id):
            super().store(batch, batch_id)
            raise OSError("stopped")

    with pytest.raises(StreamingQueryException, match="stopped"):
        CrashingJob(job.inputs, job.warehouse).catch_up()


@pytest.mark.parametrize("name", ["stream_positions", "stream_trade_pricing"])
def test_compaction_between_micro_batches_preserves_results(
    inputs, warehouse, name, monkeypatch
):
    monkeypatch.setattr(merged, "MAX_LOADS", 2)
    (job_class, source_names), tables = STREAMS[name], generate_edge_case_tables()
    for part in range(3):
        write_inputs(
            inputs.folder, **{table: tables[table][part::3] for table in source_names}
        )
    job = job_class(replace(inputs, bytes_per_micro_batch=1), warehouse)
    assert_same_rows(job.catch_up(), run_sql_equivalent(inputs.folder, name))
    assert (Path(job.root) / "_checkpoint" / "commits" / "3").exists()


@pytest.mark.parametrize(
    ("kind", "source"),
    [(feeds.PageLanding, "fundamentals"), (feeds.QuoteBoard, "quotes")],
)
def test_unusable_fetches_are_quarantined_exactly_once(inputs, warehouse, kind, source):
    job = kind(inputs, warehouse)
    write_inputs(inputs.folder, **generate_edge_case_tables())
    crash_before_commit(job)
    job.catch_up()
    unusable = run_sql_equivalent(inputs.folder, "unusable_fetches").to_pylist()
    expected = [
        (row["fetch_id"], row["problem"]) for row in unusable if row["source"] == source
    ]
    assert to_sorted_tuples(job.unusable.read(), "fetch_id", "problem") == sorted(
        expected
    )


def test_alerts_are_deduplicated_across_late_arrivals(inputs, warehouse):
    job = feeds.OpportunityAlerts(inputs, warehouse)
    initial_rows = [
        make_fundamentals_row("A", jan(5), divyield=None),
        make_fundamentals_row("A", jan(6), divyield=None),
    ]
    write_inputs(inputs.folder, bronze_fundamentals=initial_rows)
    crash_before_commit(job)
    late_rows = [
        make_fundamentals_row("A", jan(2), divyield=None, cotacao=None),
        make_fundamentals_row("A", jan(3), cotacao=9.0),
    ]
    write_inputs(
        inputs.folder,
        bronze_fundamentals=late_rows,
        bronze_quotes=[make_quote("A", jan(2), 10.0)],
    )
    assert to_sorted_tuples(job.catch_up(), "cotacao", "day") == [
        (9, jan(3)),
        (10, jan(5)),
    ]


def test_running_job_uses_quotes_written_after_start(inputs, warehouse):
    job = feeds.OpportunityAlerts(inputs, warehouse)
    queries = job.start("200 milliseconds")
    try:
        write_inputs(inputs.folder, bronze_quotes=[make_quote("A", jan(2), 7.0)])
        write_inputs(
            inputs.folder,
            bronze_fundamentals=[make_fundamentals_row("A", jan(2), cotacao=None)],
        )
        # Wait twice: the first call may return after a file listing that began before the writes.
        for query in queries:
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert to_sorted_tuples(job.read(), "ticker", "cotacao") == [("A", 7)]


def test_trade_is_priced_on_quote_arrival_and_repriced_by_out_of_order_quote(
    inputs, warehouse
):
    job = trading.TradePricing(inputs, warehouse)
    earlier_quote = make_quote("A", jan(2), 2.0)
    later_quote = make_quote("A", jan(2), 3.0)

    def ingest_and_price(**tables):
        write_inputs(inputs.folder, **tables)
        return to_sorted_tuples(job.catch_up(), "quantidade", "valor_total")

    assert ingest_and_price(bronze_trades=[trade(1, "A", jan(2), -10)]) == []
    assert ingest_and_price(bronze_quotes=[later_quote]) == [(-10, 30)]
    assert ingest_and_price(bronze_quotes=[earlier_quote]) == [(-10, 20)]


def test_pricing_prunes_trade_partitions_without_new_quotes(
    inputs, warehouse, monkeypatch
):
    monkeypatch.setattr(trading, "DAY_FOLDERS_PER_BATCH", 2)
    job = trading.TradePricing(inputs, warehouse)
    write_inputs(
        inputs.folder,
        bronze_trades=[trade(1, "A", jan(day), day) for day in (2, 2, 3, 3, 4)],
    )
    job.catch_up()
    # Corrupt another day's trade partition so the read fails unless it is pruned.
    (other_day_file,) = Path(job.trades.path).glob(f"*/period={jan(2)}/*.parquet")
    other_day_file.write_text("not Parquet")
    write_inputs(
        inputs.folder, bronze_quotes=[make_quote("A", jan(3)), make_quote("A", jan(4))]
    )
    assert to_sorted_tuples(job.catch_up(), "quantidade") == [(3,), (3,), (4,)]
