"""Named jobs that read input paths and write to an output path.

Importing a job's module registers it. Each file job has a companion ``<name>_job(spark,
data_dir)``, which runs it on the line tables in a data directory and returns its output.
"""

from linemill.jobs import (
    chains,
    comparison,
    ingest,
    numbers,
    people,
    reports,
    stations,
    streams,
    text,
    weather,
)
from linemill.jobs.registry import JOBS, JobError, run_job

__all__ = [
    "JOBS",
    "JobError",
    "chains",
    "comparison",
    "ingest",
    "numbers",
    "people",
    "reports",
    "run_job",
    "stations",
    "streams",
    "text",
    "weather",
]
