"""The command line: list the jobs, run one, or follow a landing folder with a streaming job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from types import UnionType
from typing import get_args

import pandas as pd
from pyspark.sql import SparkSession

from blockflow.functions.alerts import AlertRule
from blockflow.registry import discover_jobs, discover_stream_jobs
from blockflow.runtime import build_session
from blockflow.sinks.tables import publish
from blockflow.sources.http import HttpService
from blockflow.sources.inputs import stream_input
from blockflow.sources.services import Service


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected subcommand."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("blockflow").setLevel(logging.INFO)
    options.command(options)


def parse_settings(target: Callable, settings: Sequence[str]) -> dict[str, object]:
    """Parse `name=value` strings into keyword arguments using the type annotations of `target`."""
    parsers = {
        str: str,
        int: int,
        float: float,
        date: date.fromisoformat,
        datetime: datetime.fromisoformat,
        timedelta: lambda text: pd.Timedelta(text).to_pytimedelta(),
        Sequence[int]: lambda text: [int(part) for part in text.split(",")],
        AlertRule: _parse_rule,
        Service: _parse_service,
    }
    parameters = inspect.signature(target).parameters
    kwargs = {}
    for setting in settings:
        name, _, text = setting.partition("=")
        try:
            type_hint = parameters[name].annotation
            param_type = (
                get_args(type_hint)[0]
                if isinstance(type_hint, UnionType)
                else type_hint
            )
            kwargs[name] = parsers[param_type](text)
        except (KeyError, ValueError):
            raise SystemExit(f"{target.__name__} cannot take {setting}") from None
    return kwargs


def _parse_service(text: str) -> Service | None:
    """Parse `recorded`, or `http` with optional settings, e.g. `http,tasks=32,retries=1`."""
    kind, *settings = text.split(",")
    return {
        "http": HttpService(**parse_settings(HttpService, settings)),
        "recorded": None,
    }[kind]


def _parse_rule(text: str) -> AlertRule:
    limit, *levels = text.split(",")
    return AlertRule(int(limit), levels)


def _session(options: argparse.Namespace) -> SparkSession:
    return build_session(
        options.master, dict(text.partition("=")[::2] for text in options.conf)
    )


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in {**discover_jobs(), **discover_stream_jobs()}.items():
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    job = discover_jobs()[options.job]
    output_settings = [f"output_dir={options.output_dir}"] if options.output_dir else []
    kwargs = parse_settings(job, [*options.set, *output_settings])
    result_df = job(_session(options), options.data_dir, **kwargs)
    if options.save:
        publish(result_df, options.save)
    else:
        result_df.show(truncate=60)


def _follow(options: argparse.Namespace) -> None:
    job_class = discover_stream_jobs()[options.job]
    kwargs = parse_settings(job_class, options.set)
    spark = _session(options)
    streams = [
        stream_input(
            spark, f"{options.landing_dir}/{name}", name, options.files_per_batch
        )
        for name in job_class.inputs
    ]
    job = job_class(spark, options.output_dir, **kwargs)
    job.start(*streams, every=options.every).awaitTermination()


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="blockflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="describe every job").set_defaults(
        command=_list_jobs
    )

    run = subparsers.add_parser("run", help="run a job over the input tables")
    run.set_defaults(command=_run_job)
    run.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run.add_argument("--data-dir", required=True, help="folder of the input tables")
    run.add_argument("--output-dir", help="folder of the tables that the job maintains")
    run.add_argument(
        "--save", help="write the result as a table here instead of showing its top"
    )

    follow = subparsers.add_parser(
        "follow", help="run a streaming job on files as they land"
    )
    follow.set_defaults(command=_follow)
    follow.add_argument("job", choices=discover_stream_jobs(), metavar="JOB")
    follow.add_argument(
        "--landing-dir", required=True, help="has a subfolder per input table"
    )
    follow.add_argument(
        "--output-dir", required=True, help="holds the job's tables and progress"
    )
    follow.add_argument(
        "--every", help="such as '5 minutes'; without it, stop when caught up"
    )
    follow.add_argument(
        "--files-per-batch", type=int, help="the most files in one batch"
    )

    for subparser in (run, follow):
        subparser.add_argument(
            "--master", help="Spark master, unless the launcher sets it"
        )
        for flag, help_text in {
            "--set": "a job parameter",
            "--conf": "a Spark setting",
        }.items():
            subparser.add_argument(
                flag, action="append", default=[], metavar="NAME=VALUE", help=help_text
            )
    return parser
