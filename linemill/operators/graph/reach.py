"""Exact one-hop and two-hop inbound reachability counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    expr,
    first,
    least,
    lit,
    xxhash64,
)

from linemill.operators.columns import union_all
from linemill.operators.graph.degrees import degrees
from linemill.operators.joins import skew_aware_join, grid_join, many_to_many_join
from linemill.runtime.scratch import Snapshot, materialize

HUB_DEGREE_THRESHOLD = 256


def two_hop_counts(
    edges: DataFrame, hub_degree: int = HUB_DEGREE_THRESHOLD
) -> DataFrame:
    """For each vertex with an incoming edge, count the distinct other vertices that reach it.

    ``direct`` counts those that reach it in one hop, ``indirect`` in two hops but not in one, and
    ``both`` in one hop as well as in two.

    Two-hop paths are enumerated unless they pass through a hub: a vertex with more than
    ``hub_degree ** 2`` paths through it and many times more paths than edges. Origins are computed
    once per hub set and reused for all vertices with that same set of hub in-neighbours.
    """
    paths = col("in_degree").cast("double") * col("out_degree")
    hubs = Snapshot(
        degrees(edges)
        .filter(
            (paths > hub_degree**2)
            & (least("in_degree", "out_degree") > hub_degree**0.5)
        )
        .select(col("vertex").alias("via"))
    )
    first_hops = edges.selectExpr("src AS origin", "dst AS via")
    last_hops = edges.selectExpr("src AS via", "dst AS vertex")
    if not hubs.count:
        return _count_origins(_enumerate_origins(first_hops, last_hops, last_hops))

    non_hub_hops = skew_aware_join(last_hops, hubs, ["via"], "left_anti")
    hub_hops = materialize(skew_aware_join(last_hops, hubs, ["via"], "left_semi"))
    # Key each hub set by a 128-bit digest, whatever its size, and read its members from one
    # representative: the smallest vertex with that set.
    digest = array(*(bit_xor(xxhash64(lit(seed), "via")) for seed in range(2)))
    hub_sets = materialize(hub_hops.groupBy("vertex").agg(digest.alias("hubs")))
    set_reps = Snapshot(hub_sets.groupBy("hubs").agg(F.min("vertex").alias("vertex")))
    set_members = materialize(
        skew_aware_join(hub_hops, set_reps, ["vertex"]).select("hubs", "via")
    )
    set_origins = materialize(
        many_to_many_join(first_hops, set_members, ["via"])
        .select("hubs", "origin")
        .distinct()
    )

    # Avoid double-counting enumerated origins that also arrive via a hub, and exclude self-pairs.
    self_pairs = hub_sets.selectExpr("vertex", "vertex AS origin")
    enumerated = materialize(
        _enumerate_origins(first_hops, non_hub_hops, last_hops, self_pairs)
    )
    flagged = skew_aware_join(
        skew_aware_join(enumerated, hub_sets, ["vertex"], "left"),
        set_origins.withColumn("behind_hub", lit(True)),
        ["hubs", "origin"],
        "left",
    ).withColumn("in_two", coalesce("behind_hub", "in_two"))
    counts = _count_origins(
        flagged, count("behind_hub").alias("counted"), first("hubs").alias("hubs")
    )
    set_sizes = set_origins.groupBy("hubs").agg(count("*").alias("set_size"))
    return skew_aware_join(materialize(counts), set_sizes, ["hubs"], "left").selectExpr(
        "vertex",
        "direct",
        "indirect + coalesce(set_size, 0) - counted AS indirect",
        "both",
    )


def _enumerate_origins(
    first_hops: DataFrame,
    second_hops: DataFrame,
    direct_hops: DataFrame,
    *extra_pairs: DataFrame
) -> DataFrame:
    """Return one row per vertex and origin, with ``in_one`` and ``in_two`` reachability flags."""
    paths = grid_join(first_hops, second_hops, ["via"])
    reachable_pairs = [
        direct_hops.selectExpr("vertex", "via AS origin", "1 AS hops"),
        paths.selectExpr("vertex", "origin", "2 AS hops"),
    ]
    return (
        union_all([*reachable_pairs, *extra_pairs])
        .groupBy("vertex", "origin")
        .agg(expr("min(hops) <=> 1 AS in_one"), expr("max(hops) <=> 2 AS in_two"))
    )


def _count_origins(origins: DataFrame, *extra_aggs: Column) -> DataFrame:
    return origins.groupBy("vertex").agg(
        expr("count_if(in_one) AS direct"),
        expr("count_if(in_two AND NOT in_one AND origin <> vertex) AS indirect"),
        expr("count_if(in_one AND in_two) AS both"),
        *extra_aggs,
    )
