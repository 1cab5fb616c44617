"""Job chaining: run jobs sequentially so that later steps can read earlier outputs."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from linemill.jobs.launcher import FAILED, REFUSED, SUCCEEDED, Request, launch_job
from linemill.jobs.registry import job
from linemill.operators.columns import union_all
from linemill.plans.numbers.feeds import HITS_LAYOUT
from linemill.runtime import filesystem
from linemill.runtime.scratch import scratch_path
from linemill.runtime.session import create_local_dataframe
from linemill.sources.delimited import write_delimited
from linemill.sources.lines import number_lines, read_lines, table_path

_OUTCOMES = {
    SUCCEEDED: "succeeded",
    FAILED: "failed",
    REFUSED: "refused",
    None: "not_run",
}


class ChainError(Exception):
    """Raised when a chain step does not succeed. Earlier steps have written their output."""


def run_chain(
    spark: SparkSession, steps: Sequence[Request], report_path: str
) -> DataFrame:
    """Run ``steps`` in order, stopping with :class:`ChainError` at the first unsuccessful one.

    Each step's ``step_no``, ``job_name`` and ``outcome`` are written to ``report_path``, even if
    the chain stops early.
    """
    rows, failed_step = [], None
    for step_no, (name, inputs, output, options) in enumerate(steps, start=1):
        status = (
            None if failed_step else launch_job(spark, name, inputs, output, **options)
        )
        rows.append((step_no, name, _OUTCOMES[status]))
        if status in (FAILED, REFUSED):
            failed_step = f"step {step_no}, {name}"
    report_df = create_local_dataframe(
        spark, rows, "step_no int, job_name string, outcome string"
    )
    write_delimited(report_df.coalesce(1), report_path)
    if failed_step:
        raise ChainError(f"the chain stopped at {failed_step}")
    return report_df


@job
def chain(spark: SparkSession, steps: str, output: str) -> DataFrame:
    """Run the jobs in a JSON file in order, stop at the first failure, and write a report.

    The file contains a list of objects with name, inputs, output and, optionally, options.
    """
    step_configs = json.loads(filesystem.read_metadata_file(spark, steps))
    return run_chain(spark, [Request(**config) for config in step_configs], output)


def chained_top_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the top click lines per file, merge them in a second job, and return both outputs."""
    per_file_path = scratch_path(spark, "leaders")
    merged_path = scratch_path(spark, "merged")
    steps = [
        Request(
            "top_clicks",
            [table_path(data_dir, "number_lines")],
            per_file_path,
            {"per_file": True},
        ),
        Request("top_clicks", [per_file_path], merged_path),
    ]
    run_chain(spark, steps, scratch_path(spark, "chain_report"))
    output_df = union_all(
        read_lines(spark, step.output).withColumn("step_no", lit(step_no))
        for step_no, step in enumerate(steps, start=1)
    )
    numbered_df = HITS_LAYOUT.records(number_lines(output_df, per=["step_no"]))
    return numbered_df.selectExpr(
        "step_no", "line_id AS line_no", "click_count", "line"
    )
