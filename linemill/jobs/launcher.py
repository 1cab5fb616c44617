"""Common entry point for launching jobs from Python or the command line."""

import argparse
import inspect
import logging
import typing
from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from linemill.jobs.registry import JOBS, JobError, run_job
from linemill.runtime import filesystem
from linemill.runtime.scratch import clear_scratch
from linemill.runtime.session import build_session, create_local_dataframe
from linemill.sources.lines import read_text_files

SUCCEEDED = 0
FAILED = 1
REFUSED = 2

_log = logging.getLogger("linemill")


class Request(typing.NamedTuple):
    """The name and arguments of a job to launch."""

    name: str
    inputs: Sequence[str]
    output: str
    options: Mapping[str, object] = MappingProxyType({})


def launch_job(
    spark: SparkSession, name: str, inputs: Sequence[str], output: str, **options
) -> int:
    """Run a job, log the outcome, and return an exit code.

    ``REFUSED`` means that nothing was written: the job name is unknown (the registered names
    are logged), the paths are invalid, or a malformed line was found in strict mode.
    """
    try:
        run_job(spark, name, inputs, output, **options)
    except JobError as error:
        _log.error("%s", error)
        return REFUSED
    except Exception:
        _log.exception("%s failed", name)
        return FAILED
    _log.info("%s wrote %s", name, output)
    return SUCCEEDED


def launch_jobs(spark: SparkSession, requests: Sequence[Request]) -> DataFrame:
    """Launch jobs with text output sequentially, continuing after failures.

    Returns a report with each request's ``request_no``, ``job_name``, ``succeeded`` flag and
    ``output_lines``, the line count of its output directory immediately after the run.
    """
    rows = []
    for request_no, (name, inputs, output, options) in enumerate(requests, start=1):
        succeeded = launch_job(spark, name, inputs, output, **options) == SUCCEEDED
        line_count = (
            read_text_files(spark, output).count()
            if filesystem.exists(spark, output)
            else 0
        )
        rows.append((request_no, name, succeeded, line_count))
    schema = "request_no int, job_name string, succeeded boolean, output_lines bigint"
    return create_local_dataframe(spark, rows, schema)


def main(argv: Sequence[str] | None = None) -> int:
    """Run ``JOB INPUT... OUTPUT [--option ...]`` and clean up its intermediate tables."""
    logging.basicConfig(format="%(name)s: %(message)s")
    _log.setLevel(logging.INFO)
    args = vars(_build_parser().parse_args(argv))
    name, output = args.pop("job"), args.pop("output")
    inputs = [args.pop(input_name) for input_name in JOBS[name].inputs]
    spark = build_session(f"linemill {name}")
    try:
        return launch_job(spark, name, inputs, output, **args)
    finally:
        clear_scratch(spark)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="linemill", description="Run a job by name.")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in sorted(JOBS.items()):
        subparser = subparsers.add_parser(
            name,
            help=job.summary,
            description=job.description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for path_arg in [*job.inputs, "output"]:
            subparser.add_argument(path_arg)
        for option in job.options:
            subparser.add_argument(
                f"--{option.name.replace('_', '-')}", **_argparse_kwargs(option)
            )
    return parser


def _argparse_kwargs(option: inspect.Parameter) -> dict:
    """Build ``add_argument`` kwargs from a keyword parameter's annotation and default."""
    if option.annotation is bool:
        return {"action": "store_true"}
    value_type, *_ = typing.get_args(option.annotation) or [option.annotation]
    kwargs = {"type": value_type}
    if typing.get_origin(option.annotation) is Sequence:
        kwargs["nargs"] = "+"
    if option.default is option.empty:
        return kwargs | {"required": True}
    return kwargs | {"default": option.default, "help": "default: %(default)s"}
