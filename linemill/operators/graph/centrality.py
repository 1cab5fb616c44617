"""PageRank and HITS (hub and authority) centrality scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get, lit

from linemill.operators.columns import union_all
from linemill.operators.graph.adjacency import HOPS_PER_SNAPSHOT, Adjacency
from linemill.operators.graph.degrees import degrees, reversed_edges
from linemill.operators.joins import skew_aware_join
from linemill.runtime.scratch import Snapshot


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``(vertex, score)`` after a fixed number of power iterations from uniform scores.

    In each iteration a vertex propagates its damped score, and the remaining mass is redistributed
    uniformly. The update is linear, so the result is a weighted sum of power series terms: term 0
    is unit mass at every vertex, and term ``k`` is the mass remaining after ``k`` hops. Terms need
    no global aggregation between hops and only contain the vertices reached, so several run in one
    plan and they shrink quickly on a graph with few cycles.
    """
    vertices = Snapshot(degrees(edges))
    shares = vertices.rows.filter(col("out_degree") > 0).select(
        col("vertex").alias("src"), (damping / col("out_degree")).alias("share")
    )
    weighted = Snapshot(
        skew_aware_join(edges, shares, ["src"], "left", right_bytes=vertices.bytes)
    )

    keys = ["vertex", "distance", "is_new"]
    mass = expr("sum(mass * coalesce(share, 1)) AS mass")
    terms = [
        vertices.rows.selectExpr(
            "vertex", "0 AS distance", "true AS is_new", "1D AS mass"
        )
    ]
    totals = [float(vertices.count)]
    with Adjacency(weighted.rows, weighted.bytes) as adjacency:
        while len(totals) <= iterations and totals[-1] > 0:
            distances = range(
                len(totals), min(len(totals) + HOPS_PER_SNAPSHOT, iterations + 1)
            )
            reached = adjacency.advance(
                terms[-1].filter("is_new"), keys, [mass], len(distances)
            )
            sums = {
                f"wave_{n}": expr(f"sum(if(distance = {n}, mass, 0))")
                for n in distances
            }
            snapshot = Snapshot(reached, **sums)
            terms.append(snapshot.rows)
            totals += [snapshot.metrics[name] or 0.0 for name in sums]
    weighted.discard()

    weight = get(lit(_wave_weights(totals, iterations)), col("distance"))
    return (
        union_all(terms)
        .groupBy("vertex")
        .agg(F.sum(col("mass") * weight).alias("score"))
    )


def hubs_and_authorities(edges: DataFrame, iterations: int = 10) -> DataFrame:
    """Return ``(vertex, authority, hub)`` after a fixed number of HITS iterations.

    A vertex's authority is the sum of its in-neighbours' hub scores, and its hub score is the sum
    of its out-neighbours' authorities. Each score column is normalized to sum to 1. Normalization
    preserves relative scores, so it is only applied when they are materialized.
    """

    def propagate_scores(adjacency: Adjacency, scores: DataFrame) -> DataFrame:
        return (
            adjacency.send(scores).groupBy("vertex").agg(F.sum("score").alias("score"))
        )

    def normalize(snapshot: Snapshot, alias: str = "score") -> DataFrame:
        total = snapshot.metrics["total"] or 1.0
        return snapshot.rows.select("vertex", (col("score") / total).alias(alias))

    total = F.sum("score")
    in_degrees = edges.groupBy(col("dst").alias("vertex")).agg(
        count("*").alias("score")
    )
    authorities = Snapshot(in_degrees, total=total)
    with Adjacency(edges) as forward, Adjacency(reversed_edges(edges)) as backward:
        for iteration in range(1, iterations, HOPS_PER_SNAPSHOT):
            scores = normalize(authorities)
            for _ in range(min(HOPS_PER_SNAPSHOT, iterations - iteration)):
                scores = propagate_scores(forward, propagate_scores(backward, scores))
            previous, authorities = authorities, Snapshot(scores, total=total)
            previous.discard()
        hubs = Snapshot(propagate_scores(backward, normalize(authorities)), total=total)
    joined = normalize(authorities, "authority").join(
        normalize(hubs, "hub"), "vertex", "full"
    )
    return joined.fillna(0.0, ["authority", "hub"])


def _wave_weights(totals: list[float], iterations: int) -> list[float]:
    """Compute the coefficient of each PageRank series term from the terms' total masses.

    Each iteration shifts the coefficients by one hop, then weights term 0 so the scores sum to 1.
    """
    weights: list[float] = []
    for _ in range(iterations + 1):
        propagated = sum(
            weight * total for weight, total in zip(weights, totals[1:], strict=False)
        )
        weights.insert(0, (1 - propagated) / max(totals[0], 1))
    return weights
