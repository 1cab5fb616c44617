"""File jobs for the numeric feeds: means, maxima, top-N and sorting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, greatest, lit, max_by, pmod

from linemill.jobs.malformed import checked_records
from linemill.jobs.registry import job, run_on_tables
from linemill.operators.aggregates import ReproducibleMean
from linemill.operators.joins import skew_aware_join
from linemill.operators.ranking import top_n_rows
from linemill.plans.numbers.audit import audit_lines
from linemill.plans.numbers.feeds import (
    HITS_LAYOUT,
    PAIRS_LAYOUT,
    PAYROLL_LAYOUT,
    RATINGS_LAYOUT,
    SERIALS_LAYOUT,
)
from linemill.runtime.scratch import Snapshot, materialize
from linemill.sources.delimited import (
    number_sorted_rows,
    read_delimited,
    write_delimited,
)
from linemill.sources.lines import FILE_KEYS, read_lines, read_table
from linemill.sources.tables import write_table


@job
def key_mean(
    spark: SparkSession, ratings: str, output: str, *, strict: bool = False
) -> DataFrame:
    """Write the mean value per key, exactly reproducible regardless of input partitioning."""
    lines = read_lines(spark, ratings, feed="ratings")
    mean = ReproducibleMean("rating")
    group_cols = ["rating_key", mean.bin]
    with checked_records(
        lines, RATINGS_LAYOUT, output, strict, group_cols, mean.totals
    ) as bins_df:
        means_df = mean.of_bins(bins_df, ["rating_key"], "mean_value")
        write_delimited(means_df, output)
    return read_delimited(spark, output, means_df.schema)


@job
def dept_max(
    spark: SparkSession,
    payroll: str,
    output: str,
    *,
    floor: int = 0,
    strict: bool = False,
) -> DataFrame:
    """Write the maximum amount per department, with ``--floor`` as a lower bound."""
    lines = read_lines(spark, payroll, feed="payroll")
    max_amount = greatest(F.max("amount"), lit(floor)).alias("max_amount")
    with checked_records(
        lines, PAYROLL_LAYOUT, output, strict, ["dept"], [max_amount]
    ) as max_df:
        write_delimited(max_df, output)
    return max_df


@job
def top_clicks(
    spark: SparkSession,
    hits: str,
    output: str,
    *,
    count: int = 3,
    per_file: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Write the last line for each of the top N distinct click counts, in ascending order.

    With ``--per-file``, the top N are computed per file and ordered by folder and file name.
    """
    lines = read_lines(spark, hits, feed="hits")
    partition_cols = FILE_KEYS if per_file else []
    keys = [*partition_cols, "click_count"]
    # Find the top counts first: aggregating the line text would force a sort of all lines.
    with checked_records(
        lines, HITS_LAYOUT, output, strict, keys, [F.count("*").alias("lines")]
    ) as counts_df:
        top_counts_df = top_n_rows(
            counts_df, [desc("click_count")], count, partition_cols
        ).select(*keys)
        if per_file:
            matched_df = skew_aware_join(
                HITS_LAYOUT.records(lines), Snapshot(top_counts_df), keys, "left_semi"
            )
        else:
            # Broadcast the top counts, which have at most ``count`` rows.
            matched_df = HITS_LAYOUT.records(lines).join(
                broadcast(top_counts_df), keys, "left_semi"
            )
        top_lines_df = materialize(
            matched_df.groupBy(*keys).agg(max_by("line", "line_id").alias("line"))
        )
        write_delimited(top_lines_df, output, order_by=keys, fields=["line"])
    return top_lines_df


@job
def global_sort(
    spark: SparkSession, serials: str, output: str, *, strict: bool = False
) -> DataFrame:
    """Globally sort single-integer lines, writing each number and its original text."""
    lines = read_lines(spark, serials, feed="serials")
    sort_cols = ["num", "line"]
    with checked_records(lines, SERIALS_LAYOUT, output, strict, sort_cols) as records:
        write_delimited(records, output, order_by=sort_cols, stored=True)
    return read_delimited(spark, output, records.schema, with_line_id=True)


@job
def secondary_sort(
    spark: SparkSession,
    pairs: str,
    output: str,
    *,
    buckets: int = 2,
    strict: bool = False,
) -> DataFrame:
    """Sort integer pairs, partitioning the output by the first number modulo ``--buckets``.

    By default, even and odd first numbers are written to separate directories.
    """
    lines = read_lines(spark, pairs, feed="pairs")
    sort_cols = ["first_num", "second_num"]
    with checked_records(lines, PAIRS_LAYOUT, output, strict, sort_cols) as records:
        bucketed_df = records.withColumn("bucket", pmod("first_num", lit(buckets)))
        write_delimited(
            bucketed_df, output, route_by="bucket", order_by=sort_cols, stored=True
        )
    return read_delimited(
        spark, output, bucketed_df.schema, route_by="bucket", with_line_id=True
    )


@job
def feed_audit(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Audit all numeric feeds, writing a per-file ``report`` and a ``quarantine`` of bad lines."""
    report_df = audit_lines(
        read_table(spark, data_dir, "number_lines"), f"{output}/quarantine"
    )
    return write_table(report_df, f"{output}/report")


def key_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`key_mean` on the ratings feed in ``data_dir``."""
    return run_on_tables(spark, "key_mean", data_dir, "number_lines")


def dept_max_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`dept_max` on the payroll feed in ``data_dir``."""
    return run_on_tables(spark, "dept_max", data_dir, "number_lines")


def top_clicks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`top_clicks` on the hits feed in ``data_dir``."""
    return run_on_tables(spark, "top_clicks", data_dir, "number_lines")


def global_sort_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`global_sort` on the serials in ``data_dir`` and number the output lines."""
    output_df = number_sorted_rows(
        run_on_tables(spark, "global_sort", data_dir, "number_lines")
    )
    return output_df.selectExpr("line_id AS sort_position", "num", "line")


def secondary_sort_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`secondary_sort` on the pairs in ``data_dir`` and number each bucket's lines."""
    output_df = run_on_tables(spark, "secondary_sort", data_dir, "number_lines")
    return number_sorted_rows(output_df, per=["bucket"]).selectExpr(
        "bucket", "line_id AS sort_position", "first_num", "second_num"
    )
