"""Citation graph analyses: centrality, connected components, lineage and communities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linemill.operators.graph.centrality import hubs_and_authorities, page_rank
from linemill.operators.graph.communities import detect_communities
from linemill.operators.graph.components import connected_components
from linemill.operators.graph.degrees import degrees, reversed_edges
from linemill.operators.graph.paths import longest_distances, shortest_distances
from linemill.plans.citations.counts import find_most_cited
from linemill.plans.citations.edges import materialize_edges


def find_descendants_of_most_cited(edges: DataFrame, num_roots: int = 3) -> DataFrame:
    """Return ``(root, patent, generation)`` for all transitive citers of the most cited patents."""
    roots_df = find_most_cited(edges, num_roots).select(col("patent").alias("root"))
    return shortest_distances(reversed_edges(edges), roots_df).selectExpr(
        "root", "vertex AS patent", "distance AS generation"
    )


def compute_chain_depths(edges: DataFrame) -> DataFrame:
    """Return ``(patent, depth, oldest_ancestor)`` for each patent.

    Only citations of lower-numbered, and therefore earlier, patents are followed.
    """
    backward_edges = edges.filter(col("dst") < col("src"))
    return longest_distances(reversed_edges(backward_edges), degrees(edges)).selectExpr(
        "vertex AS patent", "distance AS depth", "origin AS oldest_ancestor"
    )


def citation_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank score of each patent in the citation graph."""
    return page_rank(materialize_edges(spark, data_dir)).withColumnRenamed(
        "vertex", "patent"
    )


def citation_hubs_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute HITS scores: authorities are foundational patents, and hubs cite many of them."""
    return hubs_and_authorities(materialize_edges(spark, data_dir)).withColumnRenamed(
        "vertex", "patent"
    )


def citation_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weakly connected components of the citation graph."""
    return connected_components(materialize_edges(spark, data_dir)).withColumnRenamed(
        "vertex", "patent"
    )


def citation_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of patents that mostly cite each other, indicating technology fields."""
    return detect_communities(materialize_edges(spark, data_dir)).withColumnRenamed(
        "vertex", "patent"
    )


def citation_descendants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all patents that transitively cite the three most cited patents, with hop distances."""
    return find_descendants_of_most_cited(materialize_edges(spark, data_dir))


def citation_chain_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each patent's longest backward citation chain and oldest reachable ancestor."""
    return compute_chain_depths(materialize_edges(spark, data_dir))
