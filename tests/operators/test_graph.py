"""Test the graph algorithms against brute-force implementations."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from linemill.operators.graph.centrality import hubs_and_authorities, page_rank
from linemill.operators.graph.communities import detect_communities
from linemill.operators.graph.components import connected_components
from linemill.operators.graph.paths import longest_distances, shortest_distances
from linemill.operators.graph.reach import two_hop_counts
from linemill.operators.graph.shared_sources import pairs_with_shared_sources
from linemill.runtime import settings
from linemill.runtime.scratch import materialize
from linemill.runtime.session import create_local_dataframe
from tests.support import (
    assert_rows_equal,
    collect_sorted_rows,
    session_settings,
    written_plans,
)


def generate_skewed_edges():
    """Generate random edges with three hubs, a long path, a cycle and a reciprocal pair."""
    rng = random.Random(5)
    edges = {tuple(rng.sample(range(60), 2)) for _ in range(70)}
    for hub in (0, 1, 2):
        edges |= {(hub, dst) for dst in rng.sample(range(60), 20)}
        edges |= {(src, hub) for src in rng.sample(range(60), 20)}
    edges |= {*pairwise([3, *range(100, 112)]), *pairwise([200, 201, 202, 200])}
    edges |= {(10**17, 300), (300, 10**17)}
    return sorted((src, dst) for src, dst in edges if src != dst)


EDGES = generate_skewed_edges()
VERTICES = sorted({vertex for edge in EDGES for vertex in edge})
OUT_NEIGHBOURS = {
    vertex: {dst for src, dst in EDGES if src == vertex} for vertex in VERTICES
}
IN_NEIGHBOURS = {
    vertex: {src for src, dst in EDGES if dst == vertex} for vertex in VERTICES
}


def create_edges_df(spark, edges=EDGES):
    return materialize(
        create_local_dataframe(spark, list(edges), "src bigint, dst bigint").coalesce(2)
    )


def compute_shortest_distances(root, neighbours):
    distances, queue = {root: 0}, [root]
    for vertex in queue:
        for neighbour in neighbours[vertex] - distances.keys():
            distances[neighbour] = distances[vertex] + 1
            queue.append(neighbour)
    return distances


def test_page_rank(spark, at_any_size):
    num_vertices = len(VERTICES)
    scores = dict.fromkeys(VERTICES, 1 / num_vertices)
    for _ in range(20):
        dangling_mass = sum(scores[v] for v in VERTICES if not OUT_NEIGHBOURS[v])
        contributions = {
            v: sum(scores[u] / len(OUT_NEIGHBOURS[u]) for u in IN_NEIGHBOURS[v])
            for v in VERTICES
        }
        scores = {
            v: 0.15 / num_vertices
            + 0.85 * (contributions[v] + dangling_mass / num_vertices)
            for v in VERTICES
        }
    assert_rows_equal(
        collect_sorted_rows(page_rank(create_edges_df(spark))), scores.items()
    )


def test_page_rank_iterates_beyond_longest_path_length(spark):
    src_rank = dst_rank = 0.5
    for _ in range(20):
        src_rank, dst_rank = (
            0.075 + 0.425 * dst_rank,
            0.075 + 0.85 * src_rank + 0.425 * dst_rank,
        )
    assert_rows_equal(
        collect_sorted_rows(page_rank(create_edges_df(spark, [(2, 1)]))),
        [(1, dst_rank), (2, src_rank)],
    )


def test_hubs_and_authorities(spark, at_any_size):
    def propagate_and_normalize(scores, neighbours):
        sums = {
            vertex: sum(scores[neighbour] for neighbour in neighbours[vertex])
            for vertex in VERTICES
        }
        return {vertex: value / sum(sums.values()) for vertex, value in sums.items()}

    hubs = dict.fromkeys(VERTICES, 1.0)
    for _ in range(10):
        authorities = propagate_and_normalize(hubs, IN_NEIGHBOURS)
        hubs = propagate_and_normalize(authorities, OUT_NEIGHBOURS)
    expected = [(vertex, authorities[vertex], hubs[vertex]) for vertex in VERTICES]
    assert_rows_equal(
        collect_sorted_rows(hubs_and_authorities(create_edges_df(spark))), expected
    )


def test_connected_components(spark, as_if_large):
    neighbours = {
        vertex: OUT_NEIGHBOURS[vertex] | IN_NEIGHBOURS[vertex] for vertex in VERTICES
    }
    reachable = {
        vertex: compute_shortest_distances(vertex, neighbours) for vertex in VERTICES
    }
    expected = [
        (vertex, min(reachable[vertex]), len(reachable[vertex])) for vertex in VERTICES
    ]
    assert collect_sorted_rows(connected_components(create_edges_df(spark))) == expected


def test_long_path_forms_single_component(spark):
    components_df = connected_components(create_edges_df(spark, pairwise(range(3000))))
    assert collect_sorted_rows(components_df) == [
        (vertex, 0, 3000) for vertex in range(3000)
    ]


def test_shortest_distances(spark, as_if_large):
    roots = [0, 200, 111]
    distances_df = shortest_distances(
        create_edges_df(spark),
        create_local_dataframe(spark, list(zip(roots)), "root bigint"),
    )
    expected = [
        (root, *entry)
        for root in roots
        for entry in compute_shortest_distances(root, OUT_NEIGHBOURS).items()
    ]
    assert collect_sorted_rows(distances_df) == sorted(expected)


def test_longest_distances(spark):
    paths = {}
    for vertex in VERTICES:
        predecessor_paths = [
            paths[source] for source in IN_NEIGHBOURS[vertex] if source < vertex
        ]
        distance = max((distance + 1 for distance, _ in predecessor_paths), default=0)
        paths[vertex] = (
            distance,
            min((origin for _, origin in predecessor_paths), default=vertex),
        )
    dag_edges_df = create_edges_df(
        spark, [(src, dst) for src, dst in EDGES if src < dst]
    )
    distances_df = longest_distances(
        dag_edges_df,
        create_local_dataframe(spark, list(zip(VERTICES)), "vertex bigint"),
    )
    assert collect_sorted_rows(distances_df) == [
        (vertex, *path) for vertex, path in paths.items()
    ]


def test_longest_distances_scales_to_long_chain(spark):
    edges_df = spark.range(2000).selectExpr("id AS src", "id + 1 AS dst")
    distances_df = longest_distances(edges_df, spark.range(2001).toDF("vertex"))
    assert collect_sorted_rows(distances_df) == [(n, n, 0) for n in range(2001)]


def test_targets_below_min_support_are_not_paired(spark):
    edges_df = spark.range(400_000).selectExpr("-1 - id % 2 AS src", "id div 2 AS dst")
    pairs_df = pairs_with_shared_sources(
        edges_df, weight=lambda out_degree: 20 / out_degree, least_shared=1.1
    )
    assert pairs_df.count() == 0


@pytest.mark.parametrize("hub_degree", [1, 10, 1000])
def test_two_hop_counts_are_exact_for_any_hub_threshold(spark, hub_degree):
    expected = []
    for vertex, one_hop in IN_NEIGHBOURS.items():
        two_hop = set().union(*(IN_NEIGHBOURS[neighbour] for neighbour in one_hop)) - {
            vertex
        }
        if one_hop:
            expected.append(
                (vertex, len(one_hop), len(two_hop - one_hop), len(two_hop & one_hop))
            )
    assert (
        collect_sorted_rows(two_hop_counts(create_edges_df(spark), hub_degree))
        == expected
    )


@pytest.mark.parametrize("cell_pairs", [3 * 3, 1000 * 1000])
def test_pairs_with_shared_sources(spark, cell_pairs):
    expected = [
        (
            a,
            b,
            len(IN_NEIGHBOURS[a] & IN_NEIGHBOURS[b]),
            len(IN_NEIGHBOURS[a]),
            len(IN_NEIGHBOURS[b]),
        )
        for a, b in combinations(VERTICES, 2)
        if len(IN_NEIGHBOURS[a] & IN_NEIGHBOURS[b]) >= 2
    ]
    assert (
        collect_sorted_rows(
            pairs_with_shared_sources(create_edges_df(spark), cell_pairs)
        )
        == expected
    )


def test_high_degree_hub_does_not_cause_quadratic_work(spark):
    degree = 100_000
    hub_edges_df = spark.range(1, degree + 1).selectExpr(
        "stack(2, 0L, id, -id, 0L) AS (src, dst)"
    )
    edges_df = materialize(
        hub_edges_df.union(create_edges_df(spark, [(-1, 5), (-1, 6)]))
    )
    assert collect_sorted_rows(pairs_with_shared_sources(edges_df)) == [(5, 6, 2, 2, 2)]
    counts = collect_sorted_rows(two_hop_counts(edges_df).filter("vertex IN (0, 4, 5)"))
    assert counts == [(0, degree, 0, 0), (4, 1, degree, 0), (5, 2, degree - 1, 1)]


def modularity(edges, membership):
    undirected_edges = {frozenset(edge) for edge in edges}
    degree_sums = Counter(
        membership[vertex] for edge in undirected_edges for vertex in edge
    )
    num_internal_edges = sum(
        len({membership[vertex] for vertex in edge}) == 1 for edge in undirected_edges
    )
    return num_internal_edges / len(undirected_edges) - sum(
        (n / (2 * len(undirected_edges))) ** 2 for n in degree_sums.values()
    )


def test_ring_of_cliques_yields_one_community_per_clique(spark, as_if_large):
    clique_starts = range(0, 60, 10)
    edges = [
        pair
        for start in clique_starts
        for pair in combinations(range(start, start + 6), 2)
    ]
    edges += [
        *((start + 1, (start + 12) % 60) for start in clique_starts),
        (70, 71),
        (71, 70),
    ]
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    expected = [
        (vertex, vertex // 10 * 10, len(neighbours[vertex]))
        for vertex in sorted(neighbours)
    ]
    assert (
        collect_sorted_rows(detect_communities(create_edges_df(spark, edges)))
        == expected
    )


def test_detects_dense_communities_despite_low_initial_modularity_gain(spark):
    rng = random.Random(15)
    pairs = combinations(range(1500), 2)
    edges = [
        (a, b) for a, b in pairs if rng.random() < (0.2 if a % 3 == b % 3 else 0.01)
    ]
    membership = {
        vertex: community_id
        for vertex, community_id, _ in detect_communities(
            create_edges_df(spark, edges)
        ).collect()
    }
    ground_truth = {vertex: vertex % 3 for vertex in membership}
    assert modularity(edges, membership) > 0.8 * modularity(edges, ground_truth)


def test_path_graph_communities_have_high_modularity(spark):
    edges = list(pairwise(range(200)))
    membership = {
        vertex: community_id
        for vertex, community_id, _ in detect_communities(
            create_edges_df(spark, edges)
        ).collect()
    }
    assert modularity(edges, membership) > 0.8


def test_partition_count_scales_with_edges_without_changing_communities(spark):
    clique_edges = [*combinations(range(1, 6), 2), *combinations(range(6, 11), 2)]
    edges_df = create_edges_df(
        spark, clique_edges + [(0, vertex) for vertex in (1, 6, *range(20, 30))]
    )
    expected = collect_sorted_rows(detect_communities(edges_df))
    with session_settings(
        spark, {settings.TASK_ROWS_KEY: "6"}
    ), written_plans() as plans:
        assert collect_sorted_rows(detect_communities(edges_df)) == expected
    partition_counts = re.findall(r"hashpartitioning\(vertex[^)]*, (\d+)\)", str(plans))
    assert max(map(int, partition_counts)) > settings.get_shuffle_partitions(spark)
