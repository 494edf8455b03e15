"""Command-line interface: `python -m scripflow JOB --data FOLDER --output FOLDER`."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession

from scripflow.errors import JobError
from scripflow.jobs import (
    alerts,
    fundamentals,
    hybrid,
    live,
    prices,
    screening,
    snapshots,
)
from scripflow.session import build_session
from scripflow.sources.inputs import Inputs
from scripflow.sources.schemas import SCHEMAS
from scripflow.sources.settings import apply_overrides, parse_assignment, read_settings
from scripflow.sources.tables import Table
from scripflow.streaming.runner import StreamRun

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    "build-snapshot": snapshots.build_fact_snapshot,
    "refresh-snapshot": snapshots.refresh_fact_snapshot,
    "import-snapshots": snapshots.import_snapshots,
    "export-snapshot": snapshots.export_snapshot,
    "screen": screening.screen_portfolio,
    "crawl-to-portfolio": screening.crawl_to_screen_portfolio,
    "fundamentals": fundamentals.company_fundamentals,
    "universe": fundamentals.investable_universe,
    "clusters": fundamentals.cluster_profiles,
    "rank": fundamentals.fundamental_ranking,
    "load-prices": prices.load_price_history,
    "load-price-matrices": prices.load_price_matrices,
    "desk-pnl": prices.daily_pnl_report,
    "evaluate": hybrid.walk_forward_evaluation,
    "evaluate-look-ahead": hybrid.point_in_time_evaluation,
    "trade-plan": hybrid.trade_plan,
    "pivot-alerts": alerts.pivot_breakout_alerts,
    "trend-alerts": alerts.trend_following_alerts,
    "backtest-trend": alerts.trend_strategy_backtest,
    "backtest-pivot": alerts.pivot_strategy_backtest,
    "stream-bars": live.stream_bars,
    "stream-closed-bars": live.stream_closed_bars,
    "stream-prices": live.stream_latest_price,
    "stream-snapshots": live.stream_snapshot_upsert,
    "stream-trend-signals": live.stream_trend_signals,
    "stream-trend-filters": live.stream_trend_filters,
    "stream-stop-alerts": live.stream_stop_alerts,
    "backfill-trend-signals": live.backfill_trend_signals,
    "backfill-trend-filters": live.backfill_trend_filters,
    "backfill-stop-alerts": live.backfill_stop_alerts,
    "stream-orders": live.stream_alert_orders,
    "stream-ticks-to-orders": live.stream_ticks_to_orders,
    "stream-trend-orders": live.stream_trend_orders,
    "backfill-trend-orders": live.backfill_trend_orders,
    "trading-session": live.live_trading_session,
    "replay-session": live.replay_trading_session,
}
# CLI options that are only added for jobs with a parameter of the same name.
JOB_OPTIONS = {
    "passphrase": {"required": True, "help": "signs the alerts"},
    "downloads": {
        "required": True,
        "metavar": "FOLDER",
        "help": "folder of wide CSV files",
    },
    "end_of_input": {
        "action": "store_true",
        "help": "all ticks have landed; close every bar",
    },
    "complete_until": {
        "metavar": "TIME",
        "type": datetime.fromisoformat,
        "help": "all ticks traded before this exchange time have landed",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print a preview of its result and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = build_session(args.master)
    try:
        if args.command == "superseded":
            print(*Table(spark, args.table).superseded(), sep="\n")
        else:
            _run_job(spark, JOBS[args.command], args).show(args.show, truncate=40)
    except JobError as error:
        print(f"scripflow: {error}", file=sys.stderr)
        return 1
    return 0


def _run_job(spark: SparkSession, job: Job, args: argparse.Namespace) -> DataFrame:
    values = vars(args)
    parameters = inspect.signature(job).parameters
    inputs = Inputs(
        spark, args.data, **{name: values[name] for name in SCHEMAS if values[name]}
    )
    job_kwargs = {name: values[name] for name in JOB_OPTIONS if name in parameters}
    if "run" in parameters:
        job_kwargs["run"] = StreamRun(args.checkpoint, args.every, args.files_per_batch)
    if "settings" in parameters:
        settings = _default_settings(job)
        if args.settings:
            settings = read_settings(spark, args.settings, settings)
        for assignment in args.set:
            settings = apply_overrides(settings, parse_assignment(assignment))
        job_kwargs["settings"] = settings
    # Drop the message body to keep the passphrase out of the logs.
    return job(inputs, args.output, **job_kwargs).drop("body")


def _default_settings(job: Job) -> object:
    default = inspect.signature(job).parameters["settings"].default
    return (
        get_type_hints(job)["settings"]()
        if default is inspect.Parameter.empty
        else default
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="scripflow", description="Equity research jobs on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not name one"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _add_job_options(job_parser, job)
    superseded_parser = subparsers.add_parser(
        "superseded", help="List the folders a table no longer needs."
    )
    superseded_parser.add_argument("table", help="folder of an output table")
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parameters = inspect.signature(job).parameters
    parser.add_argument(
        "--data", metavar="FOLDER", help="folder of <table>.parquet inputs"
    )
    parser.add_argument(
        "--output", metavar="FOLDER", required=True, help="folder for the results"
    )
    parser.add_argument(
        "--show", metavar="ROWS", type=int, default=20, help="rows to print"
    )
    if "settings" in parameters:
        fields = ", ".join(
            field.name for field in dataclasses.fields(_default_settings(job))
        )
        required = parameters["settings"].default is inspect.Parameter.empty
        parser.add_argument(
            "--settings", metavar="FILE", required=required, help=f"JSON: {fields}"
        )
        parser.add_argument(
            "--set",
            metavar="FIELD=VALUE",
            action="append",
            default=[],
            help="change one setting",
        )
    for name in filter(parameters.__contains__, JOB_OPTIONS):
        parser.add_argument(f"--{name.replace('_', '-')}", **JOB_OPTIONS[name])
    if "run" in parameters:
        parser.add_argument(
            "--checkpoint", metavar="FOLDER", required=True, help="stream progress"
        )
        parser.add_argument(
            "--every", metavar="INTERVAL", help="keep running, as in '30 seconds'"
        )
        parser.add_argument(
            "--files-per-batch", metavar="COUNT", type=int, help="batch size limit"
        )
    path_overrides = parser.add_argument_group(
        "inputs that lie outside the data folder"
    )
    for table in SCHEMAS:
        path_overrides.add_argument(f"--{table.replace('_', '-')}", metavar="PATH")
