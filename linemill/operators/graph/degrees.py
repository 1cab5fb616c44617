"""Vertex degrees and edge direction helpers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode


def degrees(edges: DataFrame) -> DataFrame:
    """Return ``(vertex, in_degree, out_degree)`` for every vertex in ``edges``."""
    endpoints = edges.select(posexplode(array("src", "dst")).alias("is_dst", "vertex"))
    return endpoints.groupBy("vertex").agg(
        F.sum("is_dst").alias("in_degree"), F.sum(1 - col("is_dst")).alias("out_degree")
    )


def reversed_edges(edges: DataFrame) -> DataFrame:
    """Swap ``src`` and ``dst``, preserving the edge attributes."""
    attribute_cols = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.select(
        col("dst").alias("src"), col("src").alias("dst"), *attribute_cols
    )


def undirected_edges(edges: DataFrame) -> DataFrame:
    """Add the reverse of every edge and deduplicate the result."""
    return edges.unionByName(reversed_edges(edges)).distinct()
