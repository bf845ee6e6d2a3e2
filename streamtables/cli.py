"""Command-line interface. Each job's options are derived from its function signature."""

import argparse
import inspect
import logging
import signal
import threading
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from streamtables.plans.catalogue import JOBS
from streamtables.session import build_session
from streamtables.streaming.runs import TriggerConfig

Jobs = Mapping[str, Callable[..., DataFrame]]


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Run one job. SIGTERM or Ctrl-C stops a streaming job cleanly, and a later run resumes it."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("streamtables").setLevel(logging.INFO)
    spark = build_session(f"streamtables {args.job}")
    stop_event = threading.Event()
    if hasattr(args, "trigger_every"):
        for signum in (signal.SIGTERM, signal.SIGINT):
            signal.signal(signum, lambda *_: stop_event.set())
    try:
        run_job(spark, args, stop_event)
    finally:
        spark.stop()


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="streamtables", description="Jobs on keyed record logs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(function=job)
        _add_options(subparser, job)
    return parser


def run_job(
    spark: SparkSession,
    args: argparse.Namespace,
    stop_event: threading.Event | None = None,
) -> DataFrame:
    """Run the job specified by the parsed `args` and return its result."""
    kwargs = dict(vars(args))
    _, job, rows_to_show = map(kwargs.pop, ("job", "function", "show"))
    if "trigger_every" in kwargs:
        interval = kwargs.pop("trigger_every")
        max_files = kwargs.pop("files_per_batch")
        rows_per_range = kwargs.pop("rows_per_range")
        accept_late = kwargs.pop("accept_late")
        kwargs["pace"] = TriggerConfig(
            interval, max_files, stop_event, rows_per_range, accept_late
        )
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.annotation == Column | None and kwargs[name]:
            kwargs[name] = expr(kwargs[name])
    result_df = job(spark, **kwargs)
    if rows_to_show:
        result_df.show(rows_to_show, truncate=100)
    return result_df


def _add_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        flag = "--" + parameter.name.replace("_", "-")
        annotation = parameter.annotation
        value_type = annotation if annotation in (int, float) else str
        if annotation is TriggerConfig:
            parser.add_argument(
                "--trigger-every",
                metavar="INTERVAL",
                help="keep running, with a batch every '30 seconds' say (default: drain and end)",
            )
            parser.add_argument(
                "--files-per-batch", type=int, metavar="N", help="limit a batch"
            )
            group = parser.add_argument_group("if the job needs its records in order")
            group.add_argument(
                "--rows-per-range", type=int, metavar="N", help="size of a step"
            )
            group.add_argument(
                "--accept-late", action="store_true", help="apply, do not fail"
            )
        elif annotation == Column | None:
            parser.add_argument(flag, metavar="SQL")
        elif annotation is bool:
            parser.add_argument(flag, action="store_true")
        elif parameter.default is parameter.empty:
            parser.add_argument(flag, type=value_type, required=True)
        else:
            parser.add_argument(
                flag,
                type=value_type,
                nargs="+" if annotation == Sequence[str] else None,
                default=parameter.default,
                help="default: %(default)s",
            )
    parser.add_argument(
        "--show", type=int, default=0, metavar="N", help="print N result rows"
    )
