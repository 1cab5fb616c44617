"""Job registry and dispatch by name."""

import inspect
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from linemill.runtime import filesystem
from linemill.runtime.scratch import scratch_path
from linemill.sources.lines import table_path

JobFunction = Callable[..., DataFrame]


class JobError(Exception):
    """Raised when a job cannot run as requested. No output has been written."""


@dataclass(frozen=True)
class Job:
    """A function ``(spark, *input paths, output, **options)`` that returns the rows it wrote."""

    name: str
    description: str
    function: JobFunction

    @property
    def summary(self) -> str:
        """The first line of the description."""
        return self.description.splitlines()[0]

    @property
    def inputs(self) -> list[str]:
        """The names of the input path parameters, in order."""
        return [p.name for p in self._parameters if p.kind is not p.KEYWORD_ONLY][1:-1]

    @property
    def options(self) -> list[inspect.Parameter]:
        """The keyword-only parameters."""
        return [p for p in self._parameters if p.kind is p.KEYWORD_ONLY]

    @property
    def _parameters(self) -> list[inspect.Parameter]:
        return list(inspect.signature(self.function).parameters.values())


JOBS: dict[str, Job] = {}


def register(metadata_source: Callable, function: JobFunction) -> None:
    """Register ``function`` as a job, using the name and docstring of ``metadata_source``."""
    name = metadata_source.__name__
    if name in JOBS:
        raise ValueError(f"there already is a job called {name}")
    JOBS[name] = Job(name, inspect.getdoc(metadata_source) or name, function)


def job(function: JobFunction) -> JobFunction:
    """Register the decorated function as a job under its own name."""
    register(function, function)
    return function


def run_job(
    spark: SparkSession, name: str, inputs: Sequence[str], output: str, **options
) -> DataFrame:
    """Run a job and return the rows that it wrote.

    Jobs overwrite their output, so an output path that overlaps an input raises :class:`JobError`.
    """
    if name not in JOBS:
        raise JobError(f"unknown job {name!r}; the jobs are: {', '.join(sorted(JOBS))}")
    expected_inputs = JOBS[name].inputs
    if len(inputs) != len(expected_inputs):
        raise JobError(
            f"{name} takes the inputs {expected_inputs}, but got {len(inputs)}"
        )
    if unknown_options := options.keys() - {
        option.name for option in JOBS[name].options
    }:
        raise JobError(f"{name} has no option {', '.join(sorted(unknown_options))}")
    for path in inputs:
        if filesystem.overlaps(spark, path, output):
            raise JobError(f"the output {output} overlaps the input {path}")
        if filesystem.is_missing(spark, path):
            raise FileNotFoundError(f"nothing lies at the input {path}")
    return JOBS[name].function(spark, *inputs, output, **options)


def run_on_tables(
    spark: SparkSession, name: str, data_dir: str, *tables: str
) -> DataFrame:
    """Run a job on line tables in ``data_dir``, writing to a new scratch directory."""
    inputs = [table_path(data_dir, table) for table in tables]
    return run_job(spark, name, inputs, scratch_path(spark, name))
