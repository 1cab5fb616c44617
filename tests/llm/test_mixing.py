"""Tests for source mixing against a reference that iteratively redistributes excess budget."""

from collections import Counter, defaultdict
from fractions import Fraction
from random import Random

import pytest

from linemill.llm.mixing import STANDARD_MIX, Mix, weights_by_name
from tests.llm.support import documents, make_edge_case_rows
from tests.support import collect_sorted_rows

SOURCE_COLUMN_DDL = ", source string"


def compute_redistributed_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: index % 3 + 1 for index, name in enumerate(names)}
    targets = dict.fromkeys(names, Fraction(0))
    excess = Fraction(sum(sizes.values()))
    while excess:
        below_cap = [name for name in names if targets[name] < 3 * sizes[name]]
        words_per_weight = excess / sum(weights[name] for name in below_cap)
        excess = 0
        for name in below_cap:
            uncapped_target = targets[name] + words_per_weight * weights[name]
            targets[name] = min(uncapped_target, 3 * sizes[name])
            excess += uncapped_target - targets[name]
    return targets


def test_sources_approximate_capped_targets_regardless_of_partitioning(
    spark, at_any_size
):
    rng = Random(0)
    counts = {"hot": 600, "Z": 3, "é": 40, "\U0001f600": 70, "￮": 150, "": 25, None: 90}
    sources = [*Counter(counts).elements()]
    rows = [(n, "w " * rng.randint(0, 40), source) for n, source in enumerate(sources)]
    rows.append((len(rows), None, "mute"))
    docs_df = documents(spark, rows, SOURCE_COLUMN_DDL)
    plan = collect_sorted_rows(STANDARD_MIX.plan(docs_df))
    assert plan == collect_sorted_rows(STANDARD_MIX.plan(docs_df.repartition(7)))

    sizes = defaultdict(int)
    sampled_words = defaultdict(int)
    for (_, text, source), (_, size, _, _, words, copies) in zip(
        rows, plan, strict=True
    ):
        assert (
            size == len((text or "").split()) and words == copies * size and copies <= 3
        )
        sizes[source] += size
        sampled_words[source] += words
    targets = compute_redistributed_targets(sizes)
    for (*_, source), (_, _, source_size, target, *_) in zip(rows, plan, strict=True):
        assert (source_size, target) == (
            sizes[source],
            pytest.approx(float(targets[source])),
        )
        assert abs(sampled_words[source] - target) <= 20


def test_edge_case_rows_are_upsampled_to_max_epochs_when_budget_is_unreachable(spark):
    docs_df = documents(
        spark,
        [(*row, None) for row in make_edge_case_rows()] + [(50, "x", "other")],
        SOURCE_COLUMN_DDL,
    )
    mixed_df = Mix(weights_by_name({None: 1}), max_epochs=2, budget_share=9).apply(
        docs_df
    )
    eligible_rows = [
        row
        for row in collect_sorted_rows(docs_df)
        if (row[1] or "").strip() and row[2] is None
    ]
    assert Counter(collect_sorted_rows(mixed_df)) == Counter(2 * eligible_rows)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(STANDARD_MIX.apply(documents(spark, [], SOURCE_COLUMN_DDL)))
        == []
    )
