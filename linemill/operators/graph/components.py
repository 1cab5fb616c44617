"""Connected components."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linemill.operators.graph.contraction import resolve_groups, relabel
from linemill.operators.graph.degrees import reversed_edges
from linemill.runtime.scratch import Snapshot


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(vertex, component, component_size)``, treating edges as undirected.

    A component is identified by its smallest vertex. Uses randomized contraction
    (Bögeholz, Brand and Todor, 2020): each round re-ranks the vertices and merges each one into
    the lowest-ranked of itself and its neighbours. This takes a logarithmic number of rounds on a
    shrinking graph, even for a single long path. Two out of three rounds rank by vertex ID instead
    of a hash, which contracts a star centred on a low ID in a single round.
    """
    levels: list[Snapshot] = []
    remaining = None
    while remaining is None or remaining.count:
        levels.append(Snapshot(_min_rank_neighbours(edges, seed=len(levels))))
        contracted = relabel(edges, levels[-1], "src", "dst").filter("src <> dst")
        normalized = contracted.selectExpr(
            "least(src, dst) AS src", "greatest(src, dst) AS dst"
        )
        previous = remaining
        remaining = Snapshot(normalized.distinct())
        if previous:
            previous.discard()
        edges = remaining.rows
    return resolve_groups(levels).toDF("vertex", "component", "component_size")


def _min_rank_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def rank_sql(column: str) -> str:
        return f"xxhash64({seed}, {column})" if seed % 3 == 2 else column

    candidate_sql = f"if({rank_sql('src')} < {rank_sql('dst')}, src, dst)"
    return (
        edges.unionByName(reversed_edges(edges))
        .selectExpr("src AS vertex", f"{candidate_sql} AS candidate")
        .groupBy("vertex")
        .agg(expr(f"min_by(candidate, {rank_sql('candidate')}) AS label"))
    )
