"""A bronze, silver and gold warehouse of Brazilian equities and trade ledgers."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from bolsamart.functions.screen import VALUE_SCREEN, with_thresholds
from bolsamart.plans.catalog import JOBS
from bolsamart.session import build_session
from bolsamart.sources.inputs import Inputs
from bolsamart.sources.loose_files import read_dated_files, sheet_files, user_list_file
from bolsamart.streaming import feeds, trading
from bolsamart.warehouse.layout import SNAPSHOT_SOURCES, Warehouse
from bolsamart.warehouse.ledgers import LedgerStore
from bolsamart.warehouse.runs import Run

_FEED_STREAMS = (
    feeds.PageLanding,
    feeds.QuoteIngest,
    feeds.QuoteBoard,
    feeds.OpportunityAlerts,
)
_TRADE_STREAMS = (trading.Positions, trading.WeeklyFlows, trading.TradePricing)
STREAMS = {job.name: job for job in (*_FEED_STREAMS, *_TRADE_STREAMS)}
_WORKBOOK_FILES = {"sheets": sheet_files, "users": user_list_file}


def _create_run(options: Namespace) -> Run:
    spark = build_session()
    return Run(
        Inputs(spark, options.inputs),
        Warehouse(spark, options.warehouse),
        options.run_date,
        since=options.since,
        strict=options.strict,
        fill_calendar_gaps=options.fill_calendar_gaps,
        screen=with_thresholds(VALUE_SCREEN, **dict(options.threshold)),
    )


def _write_or_show(rows: DataFrame, output: str | None, mode: str = "error") -> None:
    if output:
        rows.write.parquet(output, mode)
    else:
        rows.show(truncate=False)


def _run(options: Namespace) -> None:
    """Extract the fetches and sheets, load silver, rebuild gold and export it."""
    export_folder = options.export or f"{options.warehouse}/export"
    _create_run(options).extract_transform_export(export_folder)


def _extract(options: Namespace) -> None:
    """Land the new fetches, the user list and the saved sheets in bronze."""
    _create_run(options).extract()


def _transform(options: Namespace) -> None:
    """Build silver and gold from what has been landed or extracted."""
    _create_run(options).transform()


def _sql(options: Namespace) -> None:
    """Answer SQL over a warehouse's gold tables, and its silver ones as silver_<name>."""
    _write_or_show(
        Warehouse(build_session(), options.warehouse).sql(options.question),
        options.output,
    )


def _jobs(_: Namespace) -> None:
    """List the ready-made jobs and reports."""
    for name, job in JOBS.items():
        print(f"{name:<28}{inspect.getdoc(job).splitlines()[0]}")


def _job(options: Namespace) -> None:
    """Run one ready-made job or report."""
    job = JOBS[options.name]
    if options.warehouse:
        if "root" not in inspect.signature(job).parameters:
            raise SystemExit(
                f"{options.name} keeps nothing in a warehouse; use --output"
            )
        job = partial(job, root=options.warehouse)
    _write_or_show(job(build_session(), options.inputs), options.output)


def _stream(options: Namespace) -> None:
    """Start or resume a streaming job."""
    spark = build_session()
    job = STREAMS[options.name](
        Inputs(spark, options.inputs), Warehouse(spark, options.warehouse)
    )
    if options.interval:
        job.start(options.interval)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up()


def _import(options: Namespace) -> None:
    """Make an input table of <day>.parquet snapshots, <user id>.csv sheets or a CSV user list."""
    spark = build_session()
    if options.kind in _WORKBOOK_FILES:
        _write_or_show(
            _WORKBOOK_FILES[options.kind](spark, options.path), options.output
        )
    else:
        new_runs = read_dated_files(
            spark, options.path, options.kind, table=options.output
        )
        _write_or_show(new_runs, options.output, mode="append")


def _expired(options: Namespace) -> None:
    """List the old versions that earlier runs left in a warehouse. They are safe to delete."""
    warehouse = Warehouse(build_session(), options.warehouse)
    for table in (LedgerStore(warehouse).table, *warehouse.tables().values()):
        for path in table.expired_paths(options.keep):
            print(path)


def _threshold(text: str) -> tuple[str, float]:
    metric, value = text.split("=")
    return metric, float(value)


def _build_parser() -> ArgumentParser:
    inputs, warehouse, output, dated = (
        ArgumentParser(add_help=False) for _ in range(4)
    )
    inputs.add_argument("--inputs", required=True, help="the folder of input tables")
    warehouse.add_argument(
        "--warehouse", required=True, help="the warehouse's root folder"
    )
    output.add_argument(
        "--output", help="a new Parquet folder; without it, some rows are shown"
    )
    dated.add_argument("--run-date", type=date.fromisoformat, default=date.today())
    dated.add_argument(
        "--since", type=date.fromisoformat, help="skip inputs of earlier days"
    )
    dated.add_argument(
        "--strict", action="store_true", help="stop on rejected users or values"
    )
    dated.add_argument(
        "--fill-calendar-gaps", action="store_true", help="add days without a run"
    )
    dated.add_argument(
        "--threshold",
        type=_threshold,
        action="append",
        default=[],
        help="such as roic=0.15",
    )

    parser = ArgumentParser(prog="bolsamart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable[[Namespace], None], *shared: ArgumentParser
    ) -> ArgumentParser:
        name = action.__name__.lstrip("_")
        added = commands.add_parser(name, parents=shared, help=action.__doc__)
        added.set_defaults(action=action)
        return added

    command(_run, inputs, warehouse, dated).add_argument(
        "--export", help="the folder to export to"
    )
    command(_extract, inputs, warehouse, dated)
    command(_transform, inputs, warehouse, dated)
    command(_sql, warehouse, output).add_argument("question")
    command(_expired, warehouse).add_argument(
        "--keep", type=int, help="versions to keep per table"
    )
    command(_jobs)
    job = command(_job, inputs, output)
    job.add_argument("name", choices=JOBS, metavar="name")
    job.add_argument(
        "--warehouse", help="keep the job's tables here, and not in scratch space"
    )
    stream = command(_stream, inputs, warehouse)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--interval", help="such as '1 minute'; without it, catch up and stop"
    )
    importing = command(_import, output)
    importing.add_argument("kind", choices=[*SNAPSHOT_SOURCES, *_WORKBOOK_FILES])
    importing.add_argument("path")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("bolsamart").setLevel(logging.INFO)
    options.action(options)
