"""Command-line interface: ``python -m shoptrail JOB SOURCE [options]``. Options are derived from job signatures."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date
from typing import get_args, get_origin

from shoptrail.jobs import Job, discover_jobs
from shoptrail.session import open_session
from shoptrail.sources.tables import SchemaMismatch, get_session_settings
from shoptrail.sources.tasks import TaskError
from shoptrail.streaming.runner import StreamOptions

_HELP = {
    "output": "the folder for the job's tables (default: a new one under spark.checkpoint.dir)",
    "task_id": "the task to run (default: the runnable task with the lowest id)",
    "seed": "the seed of the random draw (default: %(default)s)",
    "cutoff": "the first day that is predicted and not learned from (default: %(default)s)",
    "typed_log": "an output folder of load_action_log, whose typed table is read instead of the raw log",
    "database": "the catalog database to publish to (default: a new one)",
    "direct": "insert straight into the result tables, for an account that may not create any",
    "strict": "fail on a bad time or id instead of skipping it",
}


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _add_option(parser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    flag = "--" + option.name.replace("_", "-")
    help_text = _HELP.get(option.name, "default: %(default)s")
    option_type, *_ = get_args(option.annotation) or (option.annotation,)
    if option_type is StreamOptions:
        parser.add_argument(
            "--interval",
            type=float,
            help="keep running, with a batch every so many seconds",
        )
        parser.add_argument(
            "--files-per-batch", type=int, help="the most new files to take at once"
        )
    elif option_type is bool:
        parser.add_argument(flag, action="store_true", help=help_text)
    else:
        converter = date.fromisoformat if option_type is date else option_type
        nargs = "+" if get_origin(option.annotation) is Sequence else None
        parser.add_argument(
            flag, type=converter, nargs=nargs, default=option.default, help=help_text
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shoptrail", description="Session analytics for an online shop."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "source", help="a folder of Parquet tables, or catalog:DATABASE"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new Parquet table"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to print otherwise"
        )
        for option in _get_job_options(job):
            _add_option(subparser, option)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and print or save its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if hasattr(args, "interval"):
        args.options = StreamOptions(args.interval, args.files_per_batch)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("shoptrail").setLevel(logging.INFO)

    spark = open_session(
        f"shoptrail {args.job.__name__}",
        get_session_settings(args.source, hasattr(args, "database")),
    )
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(args.job)
    }
    try:
        result = args.job(spark, args.source, **options)
    except (TaskError, SchemaMismatch) as error:
        parser.exit(1, f"shoptrail: {error}\n")
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=60)
