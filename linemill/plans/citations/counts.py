"""Patent citation counts: direct citations, co-citations and two-hop reach."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc

from linemill.operators.graph.degrees import degrees
from linemill.operators.graph.reach import two_hop_counts
from linemill.operators.graph.shared_sources import pairs_with_shared_sources
from linemill.operators.ordering import prefix_scan
from linemill.operators.ranking import top_n_rows
from linemill.plans.citations.edges import read_edges, materialize_edges


def find_most_cited(edges: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` most cited patents, breaking ties by lowest patent number."""
    cited_df = degrees(edges).filter(col("in_degree") > 0)
    return top_n_rows(cited_df, [desc("in_degree"), "vertex"], n).selectExpr(
        "place",
        "vertex AS patent",
        "in_degree AS citing_count",
        "out_degree AS reference_count",
    )


def citing_count_histogram(edges: DataFrame) -> DataFrame:
    """For each citation count, count the patents with exactly and at least that many citations."""
    by_in_degree = degrees(edges).groupBy(col("in_degree").alias("citing_count"))
    histogram_df = by_in_degree.agg(count("*").alias("patent_count"))
    return prefix_scan(
        histogram_df, [desc("citing_count")], sums=["patent_count"]
    ).selectExpr(
        "citing_count",
        "patent_count",
        "patent_count_before + patent_count AS at_least_count",
    )


def most_cited_patents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 100 most cited patents."""
    return find_most_cited(read_edges(spark, data_dir), 100)


def citation_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of citation counts, including uncited patents."""
    return citing_count_histogram(read_edges(spark, data_dir))


def cocited_patent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patent pairs co-cited at least twice, with the Jaccard similarity of their citers."""
    return pairs_with_shared_sources(materialize_edges(spark, data_dir)).selectExpr(
        "a AS patent_a",
        "b AS patent_b",
        "shared AS shared_count",
        "shared / (a_degree + b_degree - shared) AS overlap",
    )


def two_hop_citation_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the patents that cite each patent directly, only in two hops, and both ways."""
    reach_df = two_hop_counts(materialize_edges(spark, data_dir))
    return reach_df.toDF("patent", "direct_count", "indirect_count", "both_count")
