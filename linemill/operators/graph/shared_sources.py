"""Find vertex pairs with multiple common sources without a full self-join of the edges."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, when

from linemill.operators.joins import MAX_PAIRS_PER_CELL, skew_aware_join, grid_join
from linemill.runtime.scratch import Snapshot, materialize

_ROUNDING_TOLERANCE = 1e-9


def pairs_with_shared_sources(
    edges: DataFrame,
    pairs_per_cell: int = MAX_PAIRS_PER_CELL,
    weight: Callable[[Column], Column] = lambda out_degree: lit(1),
    least_shared: float = 0.0,
) -> DataFrame:
    """Return the exact set of pairs ``a < b`` with at least two common sources.

    Returns ``a``, ``b``, ``a_degree``, ``b_degree`` and ``shared``: the sum of
    ``weight(out_degree)`` over the common sources, which defaults to their count. Targets and pairs
    whose upper bound is below ``least_shared`` are pruned early; it is not a final filter.

    Uses prefix filtering, as in set similarity joins. Each target's prefix excludes its top source
    by out-degree. Of two common sources, the lower-ranked one is in both prefixes, so it still
    generates the candidate pair, and one lookup completes the count. A source with a very high
    out-degree therefore only generates candidates among targets it shares with a higher-ranked
    source, and all of those pairs are in the result.

    Most candidates come from a single source. Those that cannot qualify are pruned before the
    lookup, using the excluded source's weight and a 64-bit Bloom filter of its targets.
    """
    out_degrees = Snapshot(
        edges.groupBy("src").agg(
            count("*").alias("out_degree"),
            expr(f"bit_or({_signature_bit_sql('dst')}) AS marks"),
        )
    )
    enriched_edges = skew_aware_join(edges, out_degrees, ["src"], "left")
    targets = Snapshot(
        enriched_edges.groupBy("dst")
        .agg(
            count("*").alias("degree"),
            F.sum(weight(col("out_degree"))).alias("weight"),
            F.max(struct("out_degree", "src", "marks")).alias("busiest"),
        )
        .filter(
            (col("degree") >= 2) & (col("weight") >= least_shared - _ROUNDING_TOLERANCE)
        )
        .select("dst", "degree", "busiest.*")
        .toDF("dst", "degree", "top_size", "top", "top_marks")
    )

    def join_target_stats(df: DataFrame, column: str) -> DataFrame:
        names = [column, *(f"{column}_{name}" for name in targets.rows.columns[1:])]
        target_stats = targets.rows.toDF(*names)
        return skew_aware_join(
            df, target_stats, [column], "left", right_bytes=targets.bytes
        )

    prefixes = materialize(
        join_target_stats(enriched_edges, "dst")
        .filter("src <> dst_top")
        .select("src", "out_degree", "dst", "dst_top_size", "dst_top", "dst_top_marks")
    )
    left, right = (
        prefixes.toDF(*(name.replace("dst", side) for name in prefixes.columns))
        for side in "ab"
    )
    # Of the two excluded sources, only the lower-ranked one can be common to both targets.
    probe_sql = """if(a_top_size < b_top_size OR a_top_size = b_top_size AND a_top < b_top,
        struct(a_top AS src, b AS dst, a_top_size AS out_degree, a_top_marks AS marks),
        struct(b_top AS src, a AS dst, b_top_size AS out_degree, b_top_marks AS marks))"""
    might_contain = expr(f"(probe.marks & {_signature_bit_sql('probe.dst')}) <> 0")
    candidates = materialize(
        grid_join(left, right.drop("out_degree"), ["src"], pairs_per_cell)
        .filter("a < b")
        .withColumn("probe", expr(probe_sql))
        .groupBy("a", "b")
        .agg(
            count("*").alias("proposers"),
            F.sum(weight(col("out_degree"))).alias("shared"),
            F.max(when(might_contain, weight(col("probe.out_degree")))).alias("more"),
        )
        .filter("proposers >= 2 OR more IS NOT NULL")
        .filter(
            expr("shared + coalesce(more, 0)") >= least_shared - _ROUNDING_TOLERANCE
        )
        .drop("more")
    )

    probes = (
        join_target_stats(join_target_stats(candidates, "a"), "b")
        .withColumn("probe", expr(probe_sql))
        .select(*candidates.columns, "a_degree", "b_degree", "probe.*")
        .drop("marks")
    )
    joined = skew_aware_join(
        probes, edges.withColumn("found", lit(True)), ["src", "dst"], "left"
    )
    shared = col("shared") + when(col("found"), weight(col("out_degree"))).otherwise(0)
    return joined.filter("found OR proposers >= 2").select(
        "a", "b", shared.alias("shared"), "a_degree", "b_degree"
    )


def _signature_bit_sql(column: str) -> str:
    return f"shiftleft(1L, pmod(hash({column}), 64))"
