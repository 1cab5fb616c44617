"""Shortest and longest path distances, with no depth limit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_if, expr, lit, struct

from linemill.operators.columns import union_all
from linemill.operators.graph.adjacency import HOPS_PER_SNAPSHOT, Adjacency
from linemill.operators.joins import skew_aware_join
from linemill.runtime.scratch import Snapshot

# Each batch of hops stores its finalized rows in a separate table. Compact them at this count.
_MAX_UNMERGED_TABLES = 32


def shortest_distances(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return ``(root, vertex, distance)`` for each ``root`` itself and every vertex it reaches."""
    keys = ["root", "vertex"]
    frontier_size = count_if("is_new")
    aggs = [F.min("distance").alias("distance"), bool_and("is_new").alias("is_new")]
    initial_state = roots.selectExpr(
        "root", "root AS vertex", "0 AS distance", "true AS is_new"
    )
    state = Snapshot(initial_state, new=frontier_size)
    with Adjacency(edges) as adjacency:
        while state.metrics["new"]:
            reached = adjacency.advance(
                state.rows.filter("is_new"), keys, aggs, HOPS_PER_SNAPSHOT
            )
            visited = state.rows.withColumn("is_new", lit(False))
            merged = visited.unionByName(reached).groupBy(*keys).agg(*aggs)
            previous, state = state, Snapshot(merged, new=frontier_size)
            previous.discard()
    return state.rows.drop("is_new")


def longest_distances(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return ``(vertex, distance, origin)`` for each vertex of a directed acyclic graph.

    ``distance`` is the length of the longest path ending at the vertex. ``origin`` is the
    smallest vertex with in-degree 0 that can reach it. ``vertices`` may contain duplicates.

    Each vertex with in-degree 1 is contracted into its nearest junction (an ancestor with any other
    in-degree), found by pointer jumping in a logarithmic number of steps. A junction sends its
    result once, after receiving all incoming messages, so every edge carries a single message.
    """
    mapping = _contract_to_junctions(edges, vertices)
    junctions = mapping.rows.filter("offset = 0")
    sources = mapping.rows.selectExpr("vertex AS src", "junction", "offset")
    in_edges = skew_aware_join(
        edges,
        junctions.selectExpr("vertex AS dst", "entries"),
        ["dst"],
        right_bytes=mapping.bytes,
    )
    shortcuts = skew_aware_join(
        in_edges, sources, ["src"], "left", right_bytes=mapping.bytes
    )
    distances = _relax_in_topological_order(
        Snapshot(
            shortcuts.selectExpr(
                "junction AS src", "dst", "offset + 1 AS length", "entries"
            )
        ),
        junctions.filter("entries = 0"),
    )
    junction_distances = Snapshot(distances.withColumnRenamed("vertex", "junction"))
    return skew_aware_join(
        mapping.rows, junction_distances, ["junction"], "left"
    ).selectExpr("vertex", "distance + offset AS distance", "origin")


def _contract_to_junctions(edges: DataFrame, vertices: DataFrame) -> Snapshot:
    """Map each vertex to its in-degree (``entries``), its ``junction`` and its hop ``offset``."""
    unresolved_count = count_if("climbs")
    state = Snapshot(
        union_all([vertices.select("vertex"), edges.selectExpr("dst AS vertex", "src")])
        .groupBy("vertex")
        .agg(
            count("src").alias("entries"),
            expr("if(count(src) = 1, min(src), vertex) AS junction"),
            expr("int(count(src) = 1) AS offset"),
            expr("count(src) = 1 AS climbs"),
        ),
        climbing=unresolved_count,
    )
    while state.metrics["climbing"]:
        ancestors = state.rows.select(
            col("vertex").alias("junction"), struct("*").alias("up")
        )
        joined = skew_aware_join(
            state.rows.filter("climbs"),
            ancestors,
            ["junction"],
            "left",
            right_bytes=2 * state.bytes,
        )
        next_state = state.rows.filter("NOT climbs").union(
            joined.selectExpr(
                "vertex", "entries", "up.junction", "offset + up.offset", "up.climbs"
            )
        )
        previous = state
        state = Snapshot(next_state, climbing=unresolved_count)
        previous.discard()
    return state


def _relax_in_topological_order(edges: Snapshot, origins: DataFrame) -> DataFrame:
    """Compute longest paths, given each edge's ``length`` and target in-degree (``entries``)."""
    is_ready = expr("arrived = awaited AND NOT sent")
    initial_state = origins.selectExpr(
        "vertex", "0 AS distance", "vertex AS origin", "0L AS arrived", "0L AS awaited"
    )
    state = Snapshot(
        initial_state.withColumn("sent", lit(False)), ready=count_if(is_ready)
    )
    finalized = [state.rows.filter("sent")]
    with Adjacency(edges.rows, edges.bytes) as adjacency:
        while state.metrics["ready"]:
            next_state = state.rows.filter("NOT sent")
            for _ in range(HOPS_PER_SNAPSHOT):
                next_state = (
                    adjacency.hop(next_state, is_ready)
                    .groupBy("vertex")
                    .agg(
                        expr("max(distance + if(is_new, length, 0)) AS distance"),
                        expr("min(origin) AS origin"),
                        expr("sum(if(is_new, 1, arrived)) AS arrived"),
                        expr("max(if(is_new, entries, awaited)) AS awaited"),
                        expr("bool_or(NOT is_new AND arrived = awaited) AS sent"),
                    )
                )
            state = Snapshot(next_state, ready=count_if(is_ready))
            finalized.append(state.rows.filter("sent"))
            if len(finalized) == _MAX_UNMERGED_TABLES:
                finalized = [Snapshot(union_all(finalized)).rows]
    return union_all(finalized).select("vertex", "distance", "origin")
