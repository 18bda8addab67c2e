"""The command line: `list` the jobs, `run` one on a data folder, `stream` from a live source, `maintain` a history."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime
from typing import get_args

from quoteloom.catalog import JOBS
from quoteloom.plans.history.upkeep import (
    ROWS_PER_FILE,
    compact_small_files,
    open_existing_history,
    downsample_expired,
)
from quoteloom.session import build_session
from quoteloom.sinks.database import Database
from quoteloom.sinks.relational import ReportTable, publish_reports
from quoteloom.streaming.launch import STREAM_JOBS, StreamSettings, launch

_TYPE_PARSERS = {int: int, float: float, str: str, datetime: datetime.fromisoformat}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quoteloom").setLevel(logging.INFO)
    args.command(args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quoteloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser(
        "list", help="describe the jobs that `run` takes"
    ).set_defaults(command=_list)

    run = subparsers.add_parser("run", help="run a job on a folder of Parquet tables")
    run.set_defaults(command=_run)
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument(
        "--data", required=True, help="folder with one <table>.parquet per input table"
    )
    run.add_argument(
        "--out",
        help="new folder for the result; without it, the first rows are printed",
    )
    run.add_argument(
        "--jdbc-table",
        help="table of spark.quoteloom.jdbc.url whose rows the result replaces",
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )

    stream = subparsers.add_parser(
        "stream", help="run a streaming job", argument_default=argparse.SUPPRESS
    )
    stream.set_defaults(command=_stream)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--source",
        required=True,
        help="folder, or kafka://servers/topic for jobs that read messages",
    )
    stream.add_argument(
        "--target", required=True, help="folder for the job's checkpoint and tables"
    )
    stream.add_argument(
        "--every",
        default=None,
        help="keep running at this interval, such as '2 seconds'",
    )
    stream.add_argument(
        "--initial", help="Parquet table that a new current state starts from"
    )
    stream.add_argument(
        "--jdbc-table",
        help="table of spark.quoteloom.jdbc.url that the job is to write",
    )
    stream.add_argument(
        "--publish-to",
        help="topic that replies go to: a folder or kafka://servers/topic",
    )
    stream.add_argument(
        "--sink-format",
        help="sink of `tail` and `fan-out`: parquet, memory, console and so on",
    )
    stream.add_argument("--group", help="consumer group of `consume`")
    stream.add_argument(
        "--commits",
        help="Parquet table of committed offsets that `consume` continues from",
    )
    stream.add_argument(
        "--threshold", type=float, help="relative price move that raises an alert"
    )

    maintain = subparsers.add_parser(
        "maintain",
        help="merge the small files of a stored history, and thin its old days",
    )
    maintain.set_defaults(command=_maintain)
    maintain.add_argument(
        "history", help="folder of a history that is divided by quote_day"
    )
    maintain.add_argument("--rows-per-file", type=int, default=ROWS_PER_FILE)
    maintain.add_argument(
        "--retention-days",
        type=int,
        help="thin the days before these; without it, no row goes",
    )
    return parser


def _list(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _run(args: argparse.Namespace) -> None:
    job = JOBS[args.job]
    parameters = dict(_parse_job_parameter(job, assignment) for assignment in args.set)
    result = job(build_session(), args.data, **parameters)
    if args.jdbc_table:
        table = ReportTable(
            Database.configured(result.sparkSession), args.jdbc_table, result.schema
        )
        publish_reports({table: result})
    if args.out:
        result.write.parquet(args.out)
    if not (args.out or args.jdbc_table):
        result.show(truncate=False)


def _stream(args: argparse.Namespace) -> None:
    options = {
        field.name: getattr(args, field.name)
        for field in fields(StreamSettings)
        if field.name in args
    }
    launch(args.job, StreamSettings(build_session(), **options), args.every)


def _maintain(args: argparse.Namespace) -> None:
    history = open_existing_history(build_session(), args.history)
    if history.last_commit() is None:
        raise SystemExit(f"there is no history in {args.history}")
    if args.retention_days is not None:
        print(f"thinned {len(downsample_expired(history, args.retention_days))} days")
    print(f"merged {len(compact_small_files(history, args.rows_per_file))} days")


def _parse_job_parameter(job: Callable, assignment: str) -> tuple[str, object]:
    """Parse a `name=value` argument, converting the value to the job parameter's annotated type."""
    name, _, raw_value = assignment.partition("=")
    annotation = inspect.get_annotations(job).get(name)
    for param_type in get_args(annotation) or (annotation,):
        if param_type in _TYPE_PARSERS:
            return name, _TYPE_PARSERS[param_type](raw_value)
    raise SystemExit(f"{job.__name__} has no parameter {name!r} that can be set here")
