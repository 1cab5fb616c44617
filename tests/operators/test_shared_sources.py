"""Test that candidate pairs are pruned before the lookup that completes their shared-source counts."""

from itertools import combinations

from linemill.operators.graph import shared_sources
from linemill.runtime.scratch import materialize
from linemill.runtime.session import create_local_dataframe
from tests.support import collect_sorted_rows


def test_most_pairs_with_one_shared_source_are_pruned_early(spark, monkeypatch):
    edges = [(100, target) for target in range(10)] + [(101, 0), (101, 1)]
    for target in range(10):
        exclusive_targets = range(1000 + 20 * target, 1011 + 20 * target)
        edges += [(200 + target, dst) for dst in (target, *exclusive_targets)]
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(shared_sources, "materialize", materialize_spy)
    edges_df = create_local_dataframe(spark, edges, "src long, dst long")
    assert collect_sorted_rows(shared_sources.pairs_with_shared_sources(edges_df)) == [
        (0, 1, 2, 3, 3)
    ]
    assert materialized_dfs[-1].count() < len(list(combinations(range(10), 2))) / 2
