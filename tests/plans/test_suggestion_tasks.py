"""Tests for the partitioning of citation suggestions, using a synthetic graph."""

import random
import re

import pytest

from linemill.plans.citations import suggestions
from linemill.runtime import settings
from linemill.runtime.session import create_local_dataframe
from tests.support import collect_sorted_rows, session_settings, written_plans


def test_partition_count_scales_without_changing_suggestions(spark, monkeypatch):
    rng = random.Random(6)
    pairs = [(src, dst) for src in range(10, 80) for dst in rng.sample(range(src), 5)]
    edges = create_local_dataframe(spark, pairs, "src long, dst long")
    expected = collect_sorted_rows(suggestions.suggest_citations(edges))
    default_partitions = settings.get_shuffle_partitions(spark)

    monkeypatch.setattr(suggestions, "_SHARD_REFERENCES", 3)
    with session_settings(
        spark, {settings.TASK_ROWS_KEY: "80"}
    ), written_plans() as plans:
        actual = collect_sorted_rows(suggestions.suggest_citations(edges))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx([row[3] for row in expected])
    assert (
        max(map(int, re.findall(r"hashpartitioning\(src[^)]*, (\d+)\)", str(plans))))
        > default_partitions
    )
    assert settings.get_shuffle_partitions(spark) == default_partitions
