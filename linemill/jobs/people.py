"""File jobs for adverts, email addresses, social profiles, searches and exam results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, format_string, lit

from linemill.functions.choices import map_value
from linemill.jobs.malformed import checked_records
from linemill.jobs.registry import job, run_on_tables
from linemill.operators.aggregates import max_with_tie_breaks
from linemill.plans.people.exams import RESULT_LAYOUT, age_band, export_results
from linemill.plans.people.mail import (
    count_routable_addresses,
    estimate_distinct_addresses,
    with_partition_provider,
    write_address_sketches,
)
from linemill.plans.people.salaries import ADVERT_LAYOUT
from linemill.plans.people.social import (
    RAW_PROFILE_LAYOUT,
    SEARCH_LAYOUT,
    unpivot_metrics,
)
from linemill.sources.delimited import read_delimited, write_delimited
from linemill.sources.lines import read_lines
from linemill.sources.tables import write_table


@job
def salary_range(
    spark: SparkSession, adverts: str, output: str, *, strict: bool = False
) -> DataFrame:
    """Write the overall advertised salary range for each experience level."""
    lines = read_lines(spark, adverts)
    bounds = [F.min("low").alias("low"), F.max("high").alias("high")]
    with checked_records(
        lines, ADVERT_LAYOUT, output, strict, ["experience"], bounds
    ) as bounds_df:
        ranges_df = bounds_df.withColumn(
            "label", format_string("%d-%dk", "low", "high")
        )
        write_delimited(ranges_df, output, fields=["experience", "label"])
    return ranges_df


@job
def mail_provider_routing(
    spark: SparkSession, addresses: str, output: str
) -> DataFrame:
    """Write each email address and its count, partitioned by provider."""
    counts_df = with_partition_provider(
        count_routable_addresses(read_lines(spark, addresses))
    )
    write_delimited(counts_df, output, route_by="provider")
    return read_delimited(
        spark, output, counts_df.schema, route_by="provider", free_text="address"
    )


@job
def address_sketches(spark: SparkSession, addresses: str, output: str) -> DataFrame:
    """Write a cardinality sketch of the addresses for each file and provider."""
    return write_address_sketches(read_lines(spark, addresses), output)


@job
def address_estimates(spark: SparkSession, sketches: str, output: str) -> DataFrame:
    """Write a table of approximate distinct address counts per provider from stored sketches."""
    return write_table(
        estimate_distinct_addresses(spark.read.parquet(sketches)), output
    )


@job
def profile_metric_routing(
    spark: SparkSession, profiles: str, output: str
) -> DataFrame:
    """Write each profile's name and follower, friend and status counts, partitioned by metric."""
    records = RAW_PROFILE_LAYOUT.records(read_lines(spark, profiles))
    metrics_df = unpivot_metrics(records).select("metric", "name", "metric_value")
    write_delimited(metrics_df, output, route_by="metric", few_routes=True)
    return read_delimited(spark, output, metrics_df.schema, route_by="metric")


@job
def top_scorer_by_age_band(
    spark: SparkSession, results: str, output: str, *, strict: bool = False
) -> DataFrame:
    """Write the top exam result per age band and gender, partitioned by age band.

    Ties are broken by name, then by age, both ascending.
    """
    lines = read_lines(spark, results)
    group_cols = [age_band(), "gender"]
    top_record = max_with_tie_breaks("score", "name", "age").alias("winner")
    with checked_records(
        lines, RESULT_LAYOUT, output, strict, group_cols, [top_record]
    ) as agg_df:
        top_scorers_df = agg_df.select("age_band", "gender", "winner.*")
        labels = {
            name: concat(lit(f"{name}-"), name) for name in ("age", "gender", "score")
        }
        write_delimited(
            top_scorers_df.withColumns(labels),
            output,
            route_by="age_band",
            order_by=["gender"],
            fields=["name", *labels],
        )
    return top_scorers_df


@job
def top_search_index(
    spark: SparkSession, searches: str, output: str, *, strict: bool = False
) -> DataFrame:
    """Write the most searched person per gender, with female in bucket 0 and all others in 1."""
    lines = read_lines(spark, searches)
    top_record = max_with_tie_breaks("search_index", "name").alias("winner")
    bucket = map_value(col("gender"), {"female": 0}, default=1).alias("bucket")
    with checked_records(
        lines, SEARCH_LAYOUT, output, strict, ["gender"], [top_record]
    ) as agg_df:
        bucketed_df = agg_df.select(
            "winner.name", "gender", "winner.search_index", bucket
        )
        write_delimited(bucketed_df, output, route_by="bucket", order_by=["gender"])
    return bucketed_df.select("gender", "name", "search_index", "bucket")


@job
def score_export(spark: SparkSession, results: str, output: str) -> DataFrame:
    """Export exam results as escaped TSV files that round-trip losslessly."""
    return export_results(read_lines(spark, results, numbered=True), output)


def salary_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`salary_range` on the adverts in ``data_dir``."""
    return run_on_tables(spark, "salary_range", data_dir, "salary_lines")


def mail_provider_routing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`mail_provider_routing` on the addresses in ``data_dir``."""
    return run_on_tables(spark, "mail_provider_routing", data_dir, "mail_lines")


def profile_metric_routing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`profile_metric_routing` on the profiles in ``data_dir``."""
    return run_on_tables(spark, "profile_metric_routing", data_dir, "profile_lines")


def top_scorer_by_age_band_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`top_scorer_by_age_band` on the exam results in ``data_dir``."""
    return run_on_tables(spark, "top_scorer_by_age_band", data_dir, "score_lines")


def top_search_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`top_search_index` on the searches in ``data_dir``."""
    return run_on_tables(spark, "top_search_index", data_dir, "search_lines")
