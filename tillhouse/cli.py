"""Command-line interface: ``tillhouse JOB SOURCE [options]``. Options are derived from each job's signature."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import Any, get_type_hints

from pyspark.sql import SparkSession

from tillhouse.clock import Clock, fixed_clock, system_clock
from tillhouse.jobs import JOBS
from tillhouse.session import build_session
from tillhouse.sources.csv_files import write_csv
from tillhouse.sources.scratch import scratch_scope

# Parameters read from environment variables, to keep them out of process lists and shell histories.
SECRET_ENV_VARS = {"secret": "TILLHOUSE_SECRET", "password": "TILLHOUSE_PASSWORD"}

# Parameters that set a job's run time. They default to the current time; other dates keep the job's own default.
CURRENT_TIME_PARAMS = {"clock", "as_of", "cutoff", "started", "ended", "run_times"}

COMMON_OPTIONS = {
    "target": "the folder to write to (default: a trial run in scratch space)",
    "warehouse": "the folder of the dimensions and the fact, if the source holds only extracts",
    "since": "the first day of the sales to read (default: all sales, dated or not)",
    "until": "the last day of the sales to read",
    "by_code": "take all versions of a customer or seller together",
    "inbox": "a folder in which Parquet files arrive (default: replay the table in the source)",
    "strict": "fail on a sale without a measure or dated outside the calendar",
    "resume": "skip the steps that an earlier attempt finished",
}


def _argument_kwargs(name: str, type_hint: Any, default: Any) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for a job parameter."""
    now = system_clock()
    time_kwargs = {
        Clock: {
            "type": lambda text: fixed_clock(datetime.fromisoformat(text)),
            "default": system_clock,
        },
        date: {"type": date.fromisoformat, "default": now.date()},
        datetime: {"type": datetime.fromisoformat, "default": now},
        Sequence[datetime]: {
            "type": datetime.fromisoformat,
            "default": [now],
            "nargs": "+",
        },
    }
    if name in CURRENT_TIME_PARAMS:
        return {
            **time_kwargs[type_hint],
            "help": "ISO 8601, in UTC (default: the present)",
        }
    if type_hint is bool:
        return {"action": "store_true"}
    kwargs_by_type = {
        str | None: {},
        Sequence[str]: {"nargs": "+"},
        Sequence[int]: {"nargs": "+", "type": int},
        date: {"type": date.fromisoformat},
        date | None: {"type": date.fromisoformat},
    }
    return {
        **kwargs_by_type.get(type_hint, {"type": type_hint}),
        "default": default,
        "help": "(default: %(default)s)",
    }


def _add_job_command(subparsers: Any, job: Callable) -> None:
    doc = inspect.getdoc(job).replace("``", "")
    parser = subparsers.add_parser(
        job.__name__, help=doc.splitlines()[0].replace("%", "%%"), description=doc
    )
    parser.set_defaults(job=job)
    parser.add_argument("source", help="where the job's input tables are")
    type_hints = get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        if name in SECRET_ENV_VARS:
            parser.epilog = f"The {name} is read from the environment variable {SECRET_ENV_VARS[name]}."
            parser.set_defaults(**{name: os.environ.get(SECRET_ENV_VARS[name])})
        else:
            kwargs = _argument_kwargs(name, type_hints[name], parameter.default)
            kwargs["help"] = COMMON_OPTIONS.get(name, kwargs.get("help"))
            parser.add_argument(f"--{name.replace('_', '-')}", **kwargs)
    output_group = parser.add_argument_group(
        "the job's result"
    ).add_mutually_exclusive_group()
    output_group.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="print the first rows (default: 20)",
    )
    output_group.add_argument(
        "--to-parquet", metavar="FOLDER", help="write all rows to a new folder"
    )
    output_group.add_argument(
        "--to-csv", metavar="FOLDER", help="write all rows to a new folder"
    )


def build_parser(
    jobs: Sequence[Callable] = JOBS,
    program: str = "tillhouse",
    description: str = "Load, audit and analyse a retail sales warehouse.",
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Each job takes a Spark session, a source and its own options."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in jobs:
        _add_job_command(subparsers, job)
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run the selected job and print or write its result. The default ``parser`` exposes the warehouse jobs."""
    options = vars((parser or build_parser()).parse_args(argv))
    job, source, num_rows, to_parquet, to_csv = map(
        options.pop, ("job", "source", "show", "to_parquet", "to_csv")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"tillhouse {job.__name__}"
    )
    with scratch_scope():
        result = job(spark, source, **options)
        if to_parquet:
            result.write.parquet(to_parquet)
        elif to_csv:
            write_csv(result, to_csv)
        else:
            result.show(num_rows, truncate=120)
