"""Run the reports and their supporting jobs.

A SOURCE or DATABASE is a directory on any file system that Spark can access, or catalog:NAME for a
database in Spark's catalog.
"""

from __future__ import annotations

import inspect
import logging
import re
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from rollbook.audits.enrolments import enrolment_quarantine
from rollbook.catalogue import QUERIES
from rollbook.config import DEFAULT_CONFIG, RefundBounds, ReportConfig
from rollbook.jobs.cleaning import clean_sources
from rollbook.jobs.erasure import erase_in_place
from rollbook.jobs.export import student_timeline_export
from rollbook.jobs.history import student_snapshots_backfill
from rollbook.jobs.inspection import PREVIEW_ROWS, filter_by_name
from rollbook.jobs.memberships import build_membership_events, upsert_memberships
from rollbook.jobs.publishing import REPORTS, publish_reports
from rollbook.jobs.refresh import refresh
from rollbook.session import build_session
from rollbook.sources.loading import load_sources
from rollbook.sources.schemas import ENROLMENTS, LESSONS, REFUNDS
from rollbook.sources.warehouse import Warehouse
from rollbook.storage.database import Database
from rollbook.streaming import figures, order_desk, sessions
from rollbook.streaming.live import with_streams

CATALOG_PREFIX = "catalog:"

REPORTS_BY_NAME = {report.name: report for report in REPORTS}

# Maps each live table to its job and the source tables it reads as streams.
STREAMS = {
    "daily_enrolments": (order_desk.live_daily_enrolments, [ENROLMENTS]),
    "enrolment_sessions": (sessions.live_enrolment_sessions, [ENROLMENTS]),
    "refund_matching": (order_desk.live_refund_matching, [ENROLMENTS, REFUNDS]),
    "staff_leaderboard": (figures.live_staff_leaderboard, [LESSONS]),
    "student_scope": (figures.live_student_scope, [ENROLMENTS, REFUNDS]),
    "student_totals": (figures.live_student_totals, [ENROLMENTS, REFUNDS]),
}


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    if args.source.startswith(CATALOG_PREFIX):
        database = args.source.removeprefix(CATALOG_PREFIX)
        return Warehouse.from_catalog(spark, database, time_zone=args.time_zone)
    return Warehouse.from_folder(spark, args.source, time_zone=args.time_zone)


def _open_database(spark: SparkSession, location: str) -> Database:
    if location.startswith(CATALOG_PREFIX):
        return Database(spark, location.removeprefix(CATALOG_PREFIX))
    return Database.at(spark, location)


def _build_config(args: Namespace) -> ReportConfig:
    return ReportConfig(as_of=args.as_of, refund_bounds=args.refund_bounds)


def _bind_config(function, args: Namespace):
    """Bind the report config to ``function`` if it has a ``config`` parameter."""
    takes_config = "config" in inspect.signature(function).parameters
    return partial(function, config=_build_config(args)) if takes_config else function


def _load(spark: SparkSession, args: Namespace) -> None:
    """Validate the source tables, load them into a database and profile their columns."""
    target = _open_database(spark, args.target)
    load_sources(spark, _open_warehouse(spark, args), target=target).show(
        100, truncate=False
    )


def _clean(spark: SparkSession, args: Namespace) -> None:
    """Write deduplicated source tables with one row per id and one name per branch."""
    target = _open_database(spark, args.target)
    clean_sources(spark, _open_warehouse(spark, args), target=target).show()


def _erase(spark: SparkSession, args: Namespace) -> None:
    """Permanently purge deleted students from a database's tables, in place."""
    erase_in_place(_open_database(spark, args.target)).groupBy("source").sum().show(
        truncate=False
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Build and publish the retrospective reports, overwriting the existing tables."""
    publish_reports(
        spark,
        _open_warehouse(spark, args),
        _build_config(args),
        work=_open_database(spark, args.work),
        target=_open_database(spark, args.target),
        reports=[REPORTS_BY_NAME[args.only]] if args.only else REPORTS,
        resume=args.resume,
    ).show()


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Refresh a published report by upserting rows for people whose data has changed."""
    refresh(
        REPORTS_BY_NAME[args.report],
        _open_warehouse(spark, args),
        _build_config(args),
        work=_open_database(spark, args.work),
        target=_open_database(spark, args.target),
    ).groupBy("outcome").count().show()


def _show(spark: SparkSession, args: Namespace) -> None:
    """Count and preview the rows of a published report without rebuilding it."""
    report = REPORTS_BY_NAME[args.report]
    df = report.read(_open_database(spark, args.target))
    if args.name is not None:
        df = filter_by_name(report, df, args.name)
    print(f"{df.count()} rows")
    df.show(args.rows, truncate=40)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the history table with student totals and effort for the given dates."""
    source = _open_warehouse(spark, args)
    student_snapshots_backfill(
        spark, source, _build_config(args), days=args.days, folder=args.folder
    )


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export each student's class history as JSON Lines, partitioned by branch."""
    source = _open_warehouse(spark, args)
    student_timeline_export(spark, source, _build_config(args), folder=args.folder)


def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Split enrolment orders into accepted and quarantine tables."""
    source = _open_warehouse(spark, args)
    target = _open_database(spark, args.target)
    enrolment_quarantine(spark, source, target=target).groupBy("reason").count().show()


def _memberships(spark: SparkSession, args: Namespace) -> None:
    """Upsert the source's payments and refunds, as one batch, into the membership table."""
    upsert_memberships(
        spark, [build_membership_events(_open_warehouse(spark, args))], args.folder
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Update a live table by streaming files from a landing directory."""
    job, tables = STREAMS[args.table]
    warehouse = with_streams(_open_warehouse(spark, args), args.landing, tables)
    live_table = _bind_config(job, args)(warehouse, args.folder)
    if args.interval:
        live_table.start(args.interval).awaitTermination()
    else:
        live_table.catch_up()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a query and preview its first rows or write the full result as Parquet."""
    df = _bind_config(QUERIES[args.query], args)(spark, _open_warehouse(spark, args))
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=40)


_ARGUMENTS = {
    "query": dict(choices=QUERIES, metavar="QUERY", help="see the list command"),
    "report": dict(choices=REPORTS_BY_NAME),
    "table": dict(choices=STREAMS),
    "--as-of": dict(
        type=date.fromisoformat, default=DEFAULT_CONFIG.as_of, help="the report day"
    ),
    "--days": dict(
        type=date.fromisoformat, nargs="+", default=(), help="the days to write"
    ),
    "--folder": dict(required=True, help="where the job keeps its output"),
    "--interval": dict(
        help="keep running and look for files this often, as in '1 minute'"
    ),
    "--landing": dict(
        required=True, help="where Parquet files arrive, in a folder per table"
    ),
    "--name": dict(help="only people whose name contains this text"),
    "--only": dict(choices=REPORTS_BY_NAME, help="publish just this report"),
    "--output": dict(help="a new folder for the whole result, as Parquet"),
    "--refund-bounds": dict(
        choices=[*map(str, RefundBounds)], default=RefundBounds.INCLUSIVE
    ),
    "--resume": dict(
        action="store_true", help="keep what a stopped run staged for the same day"
    ),
    "--rows": dict(type=int, default=PREVIEW_ROWS, help="how many rows to show"),
    "--source": dict(required=True, help="the source tables"),
    "--target": dict(
        required=True, metavar="DATABASE", help="where tables are published"
    ),
    "--time-zone": dict(
        help="accept native dates and timestamps, of a school in this zone"
    ),
    "--work": dict(required=True, metavar="DATABASE", help="where tables are staged"),
}
_SOURCE_ARGS = ("--source", "--time-zone")
_REPORT_ARGS = (*_SOURCE_ARGS, "--as-of", "--refund-bounds")
_COMMANDS = {
    "load": (_load, [*_SOURCE_ARGS, "--target"]),
    "clean": (_clean, [*_SOURCE_ARGS, "--target"]),
    "erase": (_erase, ["--target"]),
    "publish": (_publish, [*_REPORT_ARGS, "--work", "--target", "--only", "--resume"]),
    "refresh": (_refresh, ["report", *_REPORT_ARGS, "--work", "--target"]),
    "show": (_show, ["report", "--target", "--name", "--rows"]),
    "backfill": (_backfill, [*_REPORT_ARGS, "--folder", "--days"]),
    "export": (_export, [*_REPORT_ARGS, "--folder"]),
    "quarantine": (_quarantine, [*_SOURCE_ARGS, "--target"]),
    "memberships": (_memberships, [*_SOURCE_ARGS, "--folder"]),
    "stream": (
        _stream,
        ["table", *_REPORT_ARGS, "--landing", "--folder", "--interval"],
    ),
    "query": (_query, ["query", *_REPORT_ARGS, "--output", "--rows"]),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="rollbook", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List all queries.")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. The process exits with a non-zero status on any failure."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(
                name.ljust(30) + re.sub(r":\w+:|`", "", query.__doc__.splitlines()[0])
            )
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("rollbook").setLevel(logging.INFO)
    spark_conf = dict(setting.split("=", 1) for setting in args.conf)
    args.run(build_session(args.master, spark_conf), args)
