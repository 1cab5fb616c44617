"""Test that the topic model matches MLlib's LDA while batching inference into far fewer steps."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors

from linemill.operators import topics

VOCABULARY_SIZE = 90


def documents(num_docs):
    """Yield ``(terms, amounts)`` documents of widely varying length, each biased toward a third of the vocabulary."""
    rng = np.random.default_rng(4)
    for doc_id in range(num_docs):
        terms = np.sort(
            rng.choice(VOCABULARY_SIZE, rng.integers(1, VOCABULARY_SIZE), replace=False)
        )
        yield terms, rng.uniform(0.1, 2, len(terms)) * np.where(
            terms % 3 == doc_id % 3, 8, 1
        )


def make_document_batch(num_docs):
    terms, term_weights = zip(*documents(num_docs), strict=True)
    return pa.record_batch({"terms": list(terms), "amounts": list(term_weights)})


def infer(batch):
    rng = np.random.default_rng(5)
    return topics._infer_doc_topic_counts(
        batch, rng.uniform(0.1, 1, (4, VOCABULARY_SIZE)), np.ones(4), 0.5
    )


# With a single document, some sampled mini-batches and some partitions are empty.
@pytest.mark.parametrize(("count", "seed"), [(60, 1), (1, -7)])
def test_model_and_topic_distributions_match_mllib(spark, count, seed):
    rows = [
        (float(n), Vectors.sparse(VOCABULARY_SIZE, *row))
        for n, row in enumerate(documents(count))
    ]
    vectors_df = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 3), ["label", "features"]
    )
    mllib_model = LDA(
        k=4,
        maxIter=6,
        seed=seed,
        subsamplingRate=1.0,
        learningOffset=1.0,
        docConcentration=[0.5],
        topicConcentration=0.3,
        optimizeDocConcentration=False,
    ).fit(vectors_df)
    model = topics.fit_topic_model(
        vectors_df,
        4,
        VOCABULARY_SIZE,
        iterations=6,
        mix_prior=0.5,
        term_prior=0.3,
        seed=seed,
    )

    assert model.counts == pytest.approx(
        mllib_model.topicsMatrix().toArray().T, rel=1e-9
    )
    assert model.leading_terms(5) == [
        (topic, rank, term, pytest.approx(weight, rel=1e-9))
        for topic, terms, weights in mllib_model.describeTopics(5).collect()
        for rank, (term, weight) in enumerate(zip(terms, weights, strict=True), start=1)
    ]
    assert dict(model.mixes(vectors_df).collect()) == {
        row.label: pytest.approx(list(row.topicDistribution), rel=1e-9)
        for row in mllib_model.transform(vectors_df).collect()
    }


@pytest.mark.parametrize("block_weights", [1, 2_000, 10**6])
def test_batched_inference_matches_per_document_inference(block_weights):
    batch = make_document_batch(40)
    expected = np.concatenate(
        [infer(batch[row : row + 1]) for row in range(len(batch))]
    )
    with patch.object(topics, "_BLOCK_WEIGHTS", block_weights):
        assert infer(batch) == pytest.approx(expected, rel=1e-10)


def test_inference_is_vectorized_in_blocks_of_bounded_size():
    with (
        patch.object(
            topics, "_exp_digamma", wraps=topics._exp_digamma
        ) as exp_digamma_spy,
        patch.object(
            topics, "_settle_some", wraps=topics._settle_some
        ) as block_inference_spy,
    ):
        infer(make_document_batch(5000))
    assert exp_digamma_spy.call_count < 5000
    assert (
        max(call.args[1].size for call in block_inference_spy.call_args_list)
        <= topics._BLOCK_WEIGHTS
    )
