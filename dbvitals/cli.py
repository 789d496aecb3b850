"""Command-line interface: python -m dbvitals <job> <data folder> [options].

Each job's options are derived from its function's keyword-only parameters.
"""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from typing import get_args

from pyspark.sql import DataFrame

from dbvitals.findings import jobs as findings_jobs
from dbvitals.models import jobs as model_jobs
from dbvitals.operators.constraints import ConstraintError
from dbvitals.plans import jobs as plan_jobs
from dbvitals.session import build_session
from dbvitals.shop import jobs as shop_jobs
from dbvitals.sources.readers import SourceError
from dbvitals.streaming import jobs as streaming_jobs
from dbvitals.telemetry import jobs as telemetry_jobs

Job = Callable[..., DataFrame]

JOB_MODULES = (
    findings_jobs,
    telemetry_jobs,
    plan_jobs,
    shop_jobs,
    model_jobs,
    streaming_jobs,
)


def all_jobs() -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def moment(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, or return the current UTC time for 'now'."""
    if text == "now":
        return datetime.now(UTC).replace(microsecond=0)
    return datetime.fromisoformat(text)


def _add_option(parser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    flag = "--" + option.name.replace("_", "-")
    if option.name == "out_dir":
        parser.add_argument(
            flag, required=True, help="where the job keeps its tables and reports"
        )
    elif option.annotation is bool:
        parser.add_argument(flag, action="store_true")
    else:
        option_type, *_ = get_args(option.annotation) or [option.annotation]
        converter = moment if option_type is datetime else option_type
        parser.add_argument(
            flag, type=converter, default=option.default, help="default: %(default)s"
        )


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="dbvitals", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in (jobs or all_jobs()).items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.add_argument(
            "data_dir", help="the folder with the input tables, <name>.parquet"
        )
        for option in _get_job_options(job):
            _add_option(subparser, option)
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="else print this many rows"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Parse the arguments and run the selected job, looking it up in `jobs` if provided."""
    jobs = jobs or all_jobs()
    parser = build_parser(jobs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    try:
        result_df = job(build_session(), args.data_dir, **options)
    except (SourceError, ConstraintError) as error:
        parser.exit(1, f"dbvitals: {error}\n")
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.show, truncate=100)
