"""Latent Dirichlet allocation (LDA) using online variational Bayes with vectorized inference.

The updates, convergence criterion and random sampling match MLlib's online ``LDA`` with
``subsamplingRate`` and ``learningOffset`` set to 1, so the same seed produces the same model.
MLlib is much slower because it infers one document at a time, including sampled duplicates.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unwrap_udt

from linemill.runtime.scratch import cached

_LEARNING_DECAY = 0.51
# A document has converged when the mean absolute change in its topic counts is at most this.
_CONVERGENCE_TOLERANCE = 1e-3
_INIT_GAMMA_SHAPE = 100.0
# MLlib uses this seed for document-topic inference on a fitted model, whatever the training seed.
_DOC_TOPIC_SEED = 1_421_925_485
# Number of term weights processed per block, small enough to fit in the CPU cache.
_BLOCK_WEIGHTS = 400_000
# Building a block costs about as much as this many iterations over it.
_REFILL_STEPS = 4
_DIGAMMA_SERIES = (691 / 32760, -1 / 132, 1 / 240, -1 / 252, 1 / 120, -1 / 12)


@dataclass(frozen=True)
class TopicModel:
    """A fitted LDA model with topic-by-term ``counts`` and document-topic prior ``mix_prior``."""

    counts: np.ndarray
    mix_prior: float

    def leading_terms(self, n: int) -> list[tuple[int, int, int, float]]:
        """Return ``(topic, rank, term, weight)`` for each topic's top ``n`` terms, from rank 1."""
        weights = self.counts / self.counts.sum(axis=1, keepdims=True)
        return [
            (topic, rank, int(term), float(row[term]))
            for topic, row in enumerate(weights)
            for rank, term in enumerate(np.argsort(-row, kind="stable")[:n], start=1)
        ]

    def mixes(self, vectors_df: DataFrame) -> DataFrame:
        """Return each document's topic distribution as ``(label, mix)``; ``mix`` sums to 1."""
        weights = _compute_term_weights(self.counts)
        prior = self.mix_prior
        start = _sample_initial_values(
            vectors_df.sparkSession, len(self.counts), _DOC_TOPIC_SEED
        )

        def infer_distributions(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts = _infer_doc_topic_counts(batch, weights, start, prior)
                topic_probs = counts / counts.sum(axis=1, keepdims=True)
                yield pa.record_batch(
                    {"label": batch["label"], "mix": _to_list_array(topic_probs)}
                )

        return _unpack_sparse_vectors(vectors_df).mapInArrow(
            infer_distributions, "label double, mix array<double>"
        )


def fit_topic_model(
    vectors_df: DataFrame,
    num_topics: int,
    terms: int,
    *,
    iterations: int,
    mix_prior: float,
    term_prior: float,
    seed: int,
) -> TopicModel:
    """Fit an LDA model to documents with a unique ``label`` and sparse, non-empty ``features``.

    Each iteration samples the corpus with replacement at a fraction of 1 and runs a single
    aggregation that returns one row per topic.
    """
    if num_topics < 2 or iterations < 0:
        raise ValueError(
            "there must be at least two topics, and iterations must not be negative"
        )
    spark = vectors_df.sparkSession
    rng = spark._jvm.java.util.Random(seed)
    counts = _sample_initial_values(spark, num_topics * terms, rng.nextLong()).reshape(
        num_topics, terms
    )
    num_updates = 0
    with cached(_unpack_sparse_vectors(vectors_df)) as documents_df:
        partition_ids = range(documents_df.rdd.getNumPartitions())
        for _ in range(iterations):
            sampled_df = documents_df.sample(True, 1.0, rng.nextLong())
            if sampled_df.isEmpty():
                continue
            base_seed = rng.nextLong()
            starts = [
                _sample_initial_values(spark, num_topics, base_seed + i)
                for i in partition_ids
            ]
            expected_counts = _compute_expected_counts(
                sampled_df, _compute_term_weights(counts), starts, mix_prior
            )
            num_updates += 1
            learning_rate = (1 + num_updates) ** -_LEARNING_DECAY
            counts = (1 - learning_rate) * counts + learning_rate * (
                expected_counts + term_prior
            )
    return TopicModel(counts, mix_prior)


def _unpack_sparse_vectors(vectors_df: DataFrame) -> DataFrame:
    features = unwrap_udt("features")
    return vectors_df.select(
        "label", features["indices"].alias("terms"), features["values"].alias("amounts")
    )


def _sample_initial_values(spark: SparkSession, size: int, seed: int) -> np.ndarray:
    """Sample gamma-distributed values near 1 using the same random generator as MLlib."""
    jvm = spark._jvm
    # Pass the seed as two ints: a small scalar would be treated as 32-bit and change the samples.
    seed_parts = spark.sparkContext._gateway.new_array(jvm.int, 2)
    seed_parts[0], seed_parts[1] = np.array([seed], ">i8").view(">i4").tolist()
    distributions = jvm.breeze.stats.distributions
    basis = distributions.RandBasis(
        jvm.org.apache.commons.math3.random.MersenneTwister(seed_parts)
    )
    samples = distributions.Gamma(
        _INIT_GAMMA_SHAPE, 1 / _INIT_GAMMA_SHAPE, basis
    ).sample(size)
    return np.array(samples.mkString(" ").split(), float)


def _compute_expected_counts(
    sampled_df: DataFrame, weights: np.ndarray, starts: list[np.ndarray], prior: float
) -> np.ndarray:
    """Compute the expected topic-term counts of the sampled documents (the E-step)."""

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros_like(weights)
        start = starts[TaskContext.get().partitionId()]
        for batch in batches:
            _, first_indices, sample_counts = np.unique(
                batch["label"], return_index=True, return_counts=True
            )
            unique_docs = batch.take(first_indices)
            counts = _infer_doc_topic_counts(unique_docs, weights, start, prior)
            totals += _compute_topic_term_counts(
                unique_docs, sample_counts, weights, _exp_digamma(counts)
            )
        topic_ids = np.arange(len(totals), dtype=np.int32)
        yield pa.record_batch({"topic": topic_ids, "counts": _to_list_array(totals)})

    schema = "topic int, counts array<double>"
    partials_df = sampled_df.mapInArrow(aggregate_partition, schema).repartition(
        "topic"
    )
    topic_totals = partials_df.mapInArrow(_sum_by_topic, schema).collect()
    return np.array([counts for _, counts in sorted(topic_totals)])


def _sum_by_topic(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(float)
    for batch in batches:
        for topic, counts in zip(
            batch["topic"].to_pylist(), batch["counts"], strict=True
        ):
            totals[topic] += counts.values.to_numpy()
    for topic, counts in totals.items():
        yield pa.record_batch(
            {"topic": np.int32([topic]), "counts": _to_list_array(counts[None])}
        )


def _infer_doc_topic_counts(
    documents: pa.RecordBatch, weights: np.ndarray, start: np.ndarray, prior: float
) -> np.ndarray:
    """Infer the topic counts of each document.

    Documents of similar length are padded into a block and updated together. Some need 100 times
    as many iterations as others, so unconverged documents carry over to the next block.
    """
    terms, amounts, lengths = _flatten_documents(documents)
    doc_offsets = np.cumsum(lengths) - lengths
    weights_by_term = np.ascontiguousarray(weights.T)
    counts = np.tile(start, (len(lengths), 1))
    pending = np.argsort(lengths)
    block = np.empty(0, int)
    while len(pending) or len(block):
        sizes = (
            (len(block) + 1 + np.arange(len(pending))) * lengths[pending] * len(start)
        )
        num_to_add = max(
            np.searchsorted(sizes, _BLOCK_WEIGHTS, "right"), 0 if len(block) else 1
        )
        block = np.concatenate([block, pending[:num_to_add]])
        pending = pending[num_to_add:]
        offsets = np.arange(lengths[block].max())
        indices = doc_offsets[block, None] + offsets
        block_weights = weights_by_term.take(terms.take(indices, mode="clip"), axis=0)
        block_amounts = amounts.take(indices, mode="clip") * (
            offsets < lengths[block, None]
        )
        counts[block], unconverged = _settle_some(
            counts[block], block_weights, block_amounts, prior
        )
        block = block[unconverged]
    return counts


def _settle_some(
    counts: np.ndarray, weights: np.ndarray, amounts: np.ndarray, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Update a block's topic counts until all converge or a refill is worth its cost.

    Returns the updated counts and a boolean mask of the unconverged documents.
    """
    weights = np.ascontiguousarray(weights.transpose(0, 2, 1))
    unconverged = np.ones(len(counts), bool)
    num_converged = 0
    wasted_steps = 0
    while num_converged < len(counts) and wasted_steps < _REFILL_STEPS * len(counts):
        doc_topic_weights = _exp_digamma(counts)
        likelihoods = np.einsum("dk,dkt->dt", doc_topic_weights, weights)
        ratios = np.divide(amounts, likelihoods, out=likelihoods)
        new_counts = doc_topic_weights * (weights @ ratios[..., None])[..., 0] + prior
        change = np.einsum("dk->d", np.abs(new_counts - counts))
        np.copyto(counts, new_counts, where=unconverged[:, None])
        unconverged &= change > _CONVERGENCE_TOLERANCE * counts.shape[1]
        num_converged = len(counts) - np.count_nonzero(unconverged)
        wasted_steps += num_converged
    return counts, unconverged


def _compute_topic_term_counts(
    documents: pa.RecordBatch,
    sample_counts: np.ndarray,
    weights: np.ndarray,
    doc_topic_weights: np.ndarray,
) -> np.ndarray:
    """Compute expected topic-term counts, weighting each document by how often it was sampled."""
    terms, amounts, lengths = _flatten_documents(documents)
    by_topic = zip(doc_topic_weights.T, weights, strict=True)
    likelihoods = sum(
        doc_weights.repeat(lengths) * row[terms] for doc_weights, row in by_topic
    )
    ratios = amounts * sample_counts.repeat(lengths) / likelihoods
    return weights * [
        np.bincount(terms, doc_weights.repeat(lengths) * ratios, weights.shape[1])
        for doc_weights in doc_topic_weights.T
    ]


def _compute_term_weights(counts: np.ndarray) -> np.ndarray:
    """Compute the geometric mean of each term's probability in each topic."""
    return _exp_digamma(counts) / _exp_digamma(counts.sum(axis=1, keepdims=True))


def _exp_digamma(values: np.ndarray) -> np.ndarray:
    """Compute ``exp(digamma(x))`` element-wise.

    Digamma is evaluated as the asymptotic series at ``x + 6`` minus ``1/x + ... + 1/(x+5)``.
    """
    shifted = values + 6
    inverse = 1 / shifted
    inverse_square, series = inverse * inverse, 0.0
    for coefficient in _DIGAMMA_SERIES:
        series += coefficient
        series *= inverse_square
    # Sum the six reciprocals in pairs, outermost first, to halve the number of divisions.
    last = values + 5
    pair_product = values * last
    series -= (values + last) * (
        1 / pair_product + 1 / (pair_product + 4) + 1 / (pair_product + 6)
    )
    # Match MLlib's digamma, which is low by up to 3e-9; this affects when some documents converge.
    mllib_inv_square = 1 / np.square(np.maximum(values, values - np.floor(values) + 49))
    series -= (
        mllib_inv_square * mllib_inv_square * (1 / 60 - mllib_inv_square * (1 / 126))
    )
    return shifted * np.exp(series - 0.5 * inverse)


def _flatten_documents(
    documents: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened term indices and frequencies, and the number of terms per document."""
    terms = documents["terms"]
    amounts = documents["amounts"]
    lengths = terms.value_lengths().to_numpy().astype(np.intp)
    return (
        terms.flatten().to_numpy().astype(np.intp),
        amounts.flatten().to_numpy(),
        lengths,
    )


def _to_list_array(rows: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(offsets, rows.ravel())
