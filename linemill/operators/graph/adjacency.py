"""Iterative message passing over a fixed edge set without reshuffling the edges."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, explode, expr, lit, when

from linemill.operators.joins import fits_in_broadcast
from linemill.operators.skew import HotKeys

# Number of hops chained in one Spark plan before materializing the result to truncate lineage.
HOPS_PER_SNAPSHOT = 5


class Adjacency:
    """An edge list prepared for repeated joins on the source vertex.

    Edges are broadcast if their measured size allows it. Otherwise they are partitioned by source
    and cached, with hot keys salted across tasks; partitions lost with an executor are recomputed.
    Use as a context manager, and materialize results before exiting it.
    """

    def __init__(self, edges: DataFrame, known_bytes: int | None = None):
        self._hubs = self._cache = None
        self._leaves_vertex = "vertex = src"
        if fits_in_broadcast(edges, known_bytes):
            self._edges = broadcast(edges)
            return

        edges_by_vertex = edges.withColumnRenamed("src", "vertex")
        partition_keys = ["src"]
        self._hubs = HotKeys(edges_by_vertex, ["vertex"], "_shard")
        if self._hubs:
            salted = self._hubs.spread(edges_by_vertex)
            edges = salted.withColumnsRenamed(
                {"vertex": "src", "_shard": "_edge_shard"}
            )
            partition_keys.append("_edge_shard")
            self._leaves_vertex += " AND _shard = _edge_shard"
        self._cache = edges.repartition(*partition_keys).sortWithinPartitions(
            *partition_keys
        )
        self._edges = self._cache.hint("merge")

    def __enter__(self) -> "Adjacency":
        if self._cache is not None:
            self._cache.persist()
        return self

    def __exit__(self, *exc_info) -> None:
        if self._cache is not None:
            self._cache.unpersist()

    def send(self, messages: DataFrame) -> DataFrame:
        """Send each row of ``messages`` along the outgoing edges of its ``vertex``.

        The result has the destination as ``vertex`` and includes the edge attributes.
        """
        senders = self._hubs.replicate(messages) if self._hubs else messages
        joined = senders.join(self._edges, expr(self._leaves_vertex))
        return joined.drop("vertex", "src", "_shard", "_edge_shard").withColumnRenamed(
            "dst", "vertex"
        )

    def advance(
        self, df: DataFrame, keys: Sequence[str], agg_exprs: Sequence[Column], hops: int
    ) -> DataFrame:
        """Return the rows reachable from ``df`` in 1 to ``hops`` hops, as a single plan.

        Each hop sends rows along the outgoing edges of their ``vertex``, adds the edge attributes,
        increments ``distance``, and aggregates by ``keys`` with ``agg_exprs``. Only rows from the
        latest hop are flagged ``is_new`` and propagated further; earlier rows are retained.
        """

        def aggregate_messages(messages: DataFrame) -> DataFrame:
            distance = expr("distance + int(is_new)")
            return (
                messages.withColumn("distance", distance).groupBy(*keys).agg(*agg_exprs)
            )

        df = aggregate_messages(self.send(df).withColumn("is_new", lit(True)))
        for _ in range(hops - 1):
            df = aggregate_messages(self.hop(df, col("is_new")))
        return df

    def hop(self, df: DataFrame, is_active: Column) -> DataFrame:
        """Return ``df`` plus a copy of each active row per outgoing edge, flagged ``is_new``.

        Unlike a union with :meth:`send`, this scans ``df`` once, so hops can be chained.
        """
        is_new_flags = when(is_active, lit([False, True])).otherwise(lit([False]))
        senders = df.withColumn("is_new", explode(is_new_flags))
        if self._hubs:
            senders = self._hubs.replicate(senders).filter("is_new OR _shard = 0")
        joined = senders.join(
            self._edges, expr(f"{self._leaves_vertex} AND is_new"), "left"
        )
        propagated = joined.withColumn("vertex", expr("if(is_new, dst, vertex)"))
        return propagated.filter("vertex IS NOT NULL")
