"""Command-line interface: ``gatetally report``, ``gatetally run`` and ``gatetally jobs``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gatetally.config import DEFAULT_CONFIG, ReportConfig
from gatetally.plans import (
    accounts,
    audits,
    exports,
    ledgers,
    managers,
    outlets,
    predictions,
    reports,
    steps,
    streams,
    workbooks,
)
from gatetally.report_job import run_report
from gatetally.session import build_session
from gatetally.sinks.tables import overwrite_table
from gatetally.storage.scratch import scratch_scope

PLAN_MODULES = (
    reports,
    workbooks,
    exports,
    ledgers,
    audits,
    managers,
    outlets,
    accounts,
    streams,
    predictions,
    steps,
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the plan modules, keyed by name."""
    return {
        name: job
        for module in PLAN_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in jobs().items():
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("gatetally").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        return (
            _report_command(spark, args)
            if args.command == "report"
            else _run_command(spark, args)
        )


def _report_command(spark: SparkSession, args: argparse.Namespace) -> int:
    settings = {field.name: getattr(args, field.name) for field in fields(ReportConfig)}
    config = ReportConfig(**settings | {"time_formats": tuple(args.time_formats)})
    inputs = args.orders, args.payments, args.hierarchy
    return (
        0
        if run_report(spark, *inputs, args.output_dir, config, args.workbook).succeeded
        else 1
    )


def _run_command(spark: SparkSession, args: argparse.Namespace) -> int:
    job = jobs()[args.job]
    parameters = inspect.signature(job).parameters
    if "output_dir" in parameters:
        options = (
            {"more_to_come": args.more_to_come} if "more_to_come" in parameters else {}
        )
        result = job(spark, args.data_dir, args.output_dir, **options)
    else:
        result = overwrite_table(
            job(spark, args.data_dir), f"{args.output_dir}/{args.job}"
        )
    if args.show:
        result.show(args.show)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gatetally", description="Payment reconciliation and sales reporting."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the ready-made jobs")

    run = subparsers.add_parser(
        "run", help="run a ready-made job over a folder of tables"
    )
    run.add_argument("job", choices=jobs(), metavar="job")
    run.add_argument("data_dir")
    run.add_argument(
        "output_dir",
        help="a folder for this job alone; a rerun replaces or resumes its work there",
    )
    run.add_argument(
        "--show",
        type=int,
        default=0,
        metavar="ROWS",
        help="print this many rows of the result",
    )
    run.add_argument(
        "--more-to-come",
        action="store_true",
        help="the streams go on after this scheduled run",
    )

    report = subparsers.add_parser(
        "report",
        help="reconcile three inputs, each a Parquet table, CSV file or workbook",
    )
    for path_arg in ("orders", "payments", "hierarchy", "output_dir"):
        report.add_argument(path_arg)
    for setting in (
        "order_gateway",
        "order_status",
        "payment_gateway",
        "payment_status",
    ):
        default = getattr(DEFAULT_CONFIG, setting)
        report.add_argument(
            f"--{setting.replace('_', '-')}",
            default=default,
            help=f"default: {default}",
        )
    report.add_argument(
        "--strict-keys",
        dest="match_null_keys",
        action="store_false",
        help="blank keys match nothing",
    )
    report.add_argument(
        "--fallback-date",
        type=date.fromisoformat,
        help="report date if no order has one",
    )
    report.add_argument(
        "--time-format",
        dest="time_formats",
        action="append",
        default=[],
        metavar="PATTERN",
        help="a further form of the order times, such as dd-MMM-yyyy; may be repeated",
    )
    report.add_argument(
        "--workbook", action="store_true", help="also write the formatted XLSX report"
    )
    return parser
