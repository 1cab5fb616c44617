"""Community detection using a parallel variant of the Louvain method (Blondel et al., 2008).

Vertices move to the neighbouring community with the highest modularity gain. After a few sweeps,
each community is contracted into one vertex and the process repeats on the coarsened graph.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from linemill.operators.graph.adjacency import Adjacency
from linemill.operators.graph.contraction import resolve_groups, relabel
from linemill.operators.graph.degrees import undirected_edges
from linemill.operators.joins import skew_aware_join
from linemill.runtime import settings
from linemill.runtime.scratch import Snapshot

# Fraction of vertices eligible to move per sweep. Neighbours that move simultaneously swap
# communities instead of merging, so a level with no gain is retried with a lower fraction.
_MOVE_FRACTIONS = (0.85, 0.4)

# While all communities are singletons, a vertex only joins one ranked higher by degree (then by
# hash and ID), which prevents pairs from swapping labels.
_CANDIDATE_OUTRANKS_VERTEX = "array(label_degree, xxhash64(label), label) > array(degree, xxhash64(vertex), vertex)"


class _Level:
    """A materialized graph of symmetric weighted edges, with self-loops for contracted edges."""

    def __init__(self, edges: DataFrame):
        self.links = Snapshot(
            edges, total=F.sum("weight"), inside=expr("sum(if(src = dst, weight, 0))")
        )
        self.degrees = Snapshot(
            self.links.rows.groupBy(col("src").alias("vertex")).agg(
                F.sum("weight").alias("degree")
            ),
            squares=expr("sum(double(degree) * degree)"),
            heaviest=F.max("degree"),
        )
        self.total = self.links.metrics["total"] or 0
        self.has_crossing_links = self.total > (self.links.metrics["inside"] or 0)

    @property
    def modularity(self) -> float:
        """Modularity of this graph with each vertex in its own community."""
        loop_weight = self.links.metrics["inside"]
        sum_squares = self.degrees.metrics["squares"]
        return loop_weight / self.total - sum_squares / self.total**2

    def merged(self, labels: Snapshot) -> "_Level":
        edges = relabel(self.links.rows, labels, "src", "dst")
        return _Level(edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight")))


def detect_communities(
    edges: DataFrame, sweeps: int = 4, min_gain: float = 0.05
) -> DataFrame:
    """Return ``(vertex, community, link_count)``, treating edges as undirected.

    A community is identified by its smallest vertex and never spans two components. Coarsening
    stops once the relative modularity gain of a level (``sweeps`` sweeps) is below ``min_gain``.
    """
    base = level = _Level(
        undirected_edges(edges).withColumn("weight", lit(1).cast("bigint"))
    )
    level_labels: list[Snapshot] = []
    move_fractions = list(_MOVE_FRACTIONS)
    seeds = count(step=sweeps)
    while level.has_crossing_links and move_fractions:
        with settings.shuffles_sized_for(edges.sparkSession, level.links.count):
            labels = _move_vertices(level, sweeps, move_fractions[0], next(seeds))
            next_level = level.merged(labels)
        gain = next_level.modularity - level.modularity
        if gain <= 0:
            move_fractions.pop(0)
            continue
        level = next_level
        level_labels.append(labels)
        if gain < min_gain * level.modularity:
            break

    if not level_labels:
        level_labels.append(
            Snapshot(base.degrees.rows.selectExpr("vertex", "vertex AS label"))
        )
    members = resolve_groups(level_labels).join(base.degrees.rows, "vertex")
    return members.selectExpr("vertex", "group AS community", "degree AS link_count")


def _move_vertices(
    level: _Level, sweeps: int, move_fraction: float, seed: int
) -> Snapshot:
    """Run the local moving phase from singleton communities; return ``(vertex, degree, label)``."""
    size = level.degrees.bytes
    dst_degrees = level.degrees.rows.withColumnRenamed("vertex", "dst")
    non_loop_edges = level.links.rows.filter("src <> dst")
    edges = skew_aware_join(
        non_loop_edges, dst_degrees, ["dst"], "left", right_bytes=size
    )

    members = level.degrees.rows.selectExpr(
        "*", "vertex AS label", "degree AS label_degree"
    )
    labels = None
    with Adjacency(edges, level.links.bytes + 8 * level.links.count) as adjacency:
        for sweep in range(sweeps):
            candidates = adjacency.send(members.drop("degree")).filter(
                f"pmod(xxhash64({seed + sweep}, vertex), 1000) < {1000 * move_fraction}"
            )
            if sweep == 0:
                candidates = candidates.filter(_CANDIDATE_OUTRANKS_VERTEX)
            previous, labels = labels, Snapshot(
                _select_best_labels(members, candidates, level)
            )
            if previous:
                previous.discard()
            if sweep + 1 < sweeps:
                totals = labels.rows.groupBy("label").agg(
                    F.sum("degree").alias("label_degree")
                )
                members = skew_aware_join(
                    labels.rows, totals, ["label"], "left", right_bytes=size
                )
    return labels


def _select_best_labels(
    members: DataFrame, candidates: DataFrame, level: _Level
) -> DataFrame:
    """Select the current or candidate community with the highest modularity gain per vertex.

    Candidates are shuffled once by vertex, and only each task's best reaches the final aggregation.
    To avoid skew, a hub's candidates are pre-aggregated by community and then spread across tasks.
    """
    spark = members.sparkSession
    total_weight = level.total
    hub_threshold = settings.get_task_rows(spark)
    is_hub = col("degree") > hub_threshold
    keys = ["vertex", "degree", "label", "label_degree"]
    if min(level.degrees.metrics["heaviest"], level.degrees.count) > hub_threshold:
        hub_weights = (
            candidates.filter(is_hub)
            .groupBy(*keys)
            .agg(F.sum("weight").alias("weight"))
        )
        candidates = candidates.filter(~is_hub).unionByName(hub_weights)
    current_labels = members.selectExpr("*", "0L AS weight", "1 AS is_own")
    label_weights = (
        current_labels.unionByName(candidates.withColumn("is_own", lit(0)))
        .withColumn("shard", when(is_hub, col("label")))
        .repartition("vertex", "shard")
        .groupBy(*keys, "shard")
        .agg(F.sum("weight").alias("weight"), F.max("is_own").alias("is_own"))
    )
    gain_sql = f"weight - degree / {total_weight} * (label_degree - is_own * degree)"
    best_label = expr(
        f"max(struct({gain_sql}, is_own, hash(label), label)).label AS label"
    )
    return label_weights.groupBy("vertex", "degree").agg(best_label)
