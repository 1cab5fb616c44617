"""Tests for the rule ensemble and document quality scoring."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import expr, struct

from linemill.llm.boosting import sigmoid
from linemill.llm.corpus import read_corpus
from linemill.llm.quality import (
    fit_quality_model,
    filter_by_quality,
    quality_scores,
    score_quality,
)
from linemill.llm.rule_ensemble import RuleEnsemble, fit_lasso_logistic
from linemill.runtime.session import create_local_dataframe
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support import get_physical_plan, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    # Corrupt every fourth text to create low-quality examples.
    texts = [
        generate_text(rng, 80).replace(" ", " " if n % 4 else "$$ ") for n in range(120)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(120)] + [
        (None, 1),
        (5, None),
        (999, 0),
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    return fit_quality_model(
        docs_df, create_local_dataframe(spark, labels, LABELS_SCHEMA)
    )


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 20)) < 0.4
    labels = (
        rng.random(3000) < sigmoid(2.0 * features[:, 0] - 1.5 * features[:, 1])
    ).astype(float)
    bias, *weights = fit_lasso_logistic(features, labels, penalty=0.02)
    gradient = features.T @ (labels - sigmoid(bias + features @ weights)) / 3000
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert gradient[:2] == pytest.approx([0.02, -0.02], abs=1e-4)
    assert np.abs(gradient[2:]).max() <= 0.02


def test_rule_ensemble_learns_conjunction_and_round_trips_through_json(spark):
    features = np.random.default_rng(0).random((2400, 3))
    labels = (features[:, 0] > 0.5) & (features[:, 1] <= 0.4)
    fitted = RuleEnsemble.fit("abc", features[:2000], labels[:2000].astype(float))
    assert len(fitted.rules) < 20 and " and " in fitted.describe()[0]
    restored = RuleEnsemble.from_json(fitted.to_json())
    assert restored == fitted
    holdout_df = create_local_dataframe(
        spark, features[2000:].tolist(), "a double, b double, c double"
    )
    probabilities = np.array(
        holdout_df.select(restored.probability(struct(*"abc"))).collect()
    )[:, 0]
    assert np.mean((probabilities > 0.5) == labels[2000:]) > 0.99


def test_quality_scores_have_high_recall_on_held_out_documents(spark, sample_dir):
    scores_df = quality_scores(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(
        scores_df
    ) and "Python" not in get_physical_plan(scores_df)
    assert [dtype for _, dtype in scores_df.dtypes] == [
        "bigint",
        "boolean",
        "double",
        "int",
    ]
    labeled_df = scores_df.filter("held_out").join(
        read_corpus(spark, sample_dir, "labels"), "doc_id"
    )
    recalls = (
        labeled_df.groupBy("quality")
        .agg(expr("avg(int(predicted = quality))"))
        .collect()
    )
    assert len(recalls) == 2 and min(recall for _, recall in recalls) >= 0.9


def test_scores_every_edge_case_row(spark, model):
    scores = collect_sorted_rows(
        score_quality(documents(spark, make_edge_case_rows()), model)
    )
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[1] == dict(scores)[2]


def test_filter_scores_full_text_and_preserves_columns(spark, model):
    clean_text = generate_text(Random(2), 80)
    corrupt_tail_text = (
        clean_text + "\n" + generate_text(Random(3), 5000).replace(" ", "$$ ")
    )
    docs_df = documents(
        spark,
        [(1, clean_text), (1, clean_text), (None, clean_text), (2, corrupt_tail_text)],
    )
    assert collect_sorted_rows(
        filter_by_quality(docs_df, model)
    ) == collect_sorted_rows(docs_df.filter("NOT doc_id <=> 2"))


def test_model_fitted_without_labels_returns_neutral_score(spark):
    empty_df = documents(spark, [])
    untrained_model = fit_quality_model(
        empty_df, create_local_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert collect_sorted_rows(score_quality(empty_df, untrained_model)) == []
    assert collect_sorted_rows(
        score_quality(documents(spark, [(1, "text")]), untrained_model)
    ) == [(1, 0.5)]
