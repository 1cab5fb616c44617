"""PII detection and redaction using gradient-boosted trees over candidate spans.

High-recall recognizers generate overlapping candidate spans, which the trees score on format and
context features. Scores are calibrated on held-out examples, and a threshold per PII kind selects
the spans to redact. Validated matches of strict patterns are kept regardless of score.
Detection is a single pass over the texts, with no shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, concat_ws, sha2, size, transform
from pyspark.sql.pandas.types import from_arrow_type

from linemill.llm.batches import slice_bounds
from linemill.llm.boosting import BoostedTrees, sigmoid
from linemill.llm.corpus import read_corpus
from linemill.llm.pii_candidates import (
    RECOGNIZERS,
    PII_KINDS,
    Candidate,
    generate_candidates,
)
from linemill.llm.pii_examples import Example, generate_synthetic_examples
from linemill.llm.rule_ensemble import fit_lasso_logistic

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "strict": pa.bool_(),
        "probability": pa.float64(),
    }
)
_SCAN_BATCH_SIZE = 2**21
_SCORE_BATCH_SIZE = 10_000
_CALIBRATION_INTERVAL = 4
_CALIBRATION_PENALTY = 1e-4


@dataclass(frozen=True)
class PiiModel:
    """A boosted-tree PII classifier with Platt scaling and a decision threshold per kind."""

    forest: BoostedTrees
    intercept: float
    slope: float
    thresholds: Mapping[str, float]

    def detect(self, texts: pa.Array) -> list[list[dict]]:
        """Return the detected spans for each text, sorted by kind and then start offset."""
        detections = []
        for start, stop in slice_bounds(texts, _SCAN_BATCH_SIZE):
            accepted_by_row = defaultdict(list)
            for candidate, prob in self.scored(texts[start:stop]):
                if candidate.strict or prob >= self.thresholds[candidate.kind]:
                    accepted_by_row[candidate.row].append((candidate, prob))
            detections += [
                _resolve_overlaps(accepted_by_row[row]) for row in range(stop - start)
            ]
        return detections

    def scored(self, texts: pa.Array) -> Iterator[tuple[Candidate, float]]:
        """Yield each candidate with its calibrated probability of being PII."""
        for batch in batched(generate_candidates(texts), _SCORE_BATCH_SIZE):
            candidates, features = zip(*batch, strict=True)
            margins = self.forest.margins(np.array(features, float))
            yield from zip(
                candidates, sigmoid(self.intercept + self.slope * margins), strict=True
            )


def fit_pii_model(examples: Sequence[Example], min_precision: float = 0.98) -> PiiModel:
    """Fit a model on in-memory examples, holding out every fourth one for calibration.

    Each kind gets the lowest threshold >= 0.5 that reaches ``min_precision`` on the holdout set.
    """
    samples = list(
        generate_candidates(pa.array([text for text, _ in examples], pa.string()))
    )
    candidates = [candidate for candidate, _ in samples]
    features = np.array([row for _, row in samples], float)
    labels = np.array(
        [(c.kind, c.start, c.end) in examples[c.row][1] for c in candidates], float
    )
    holdout = np.array(
        [candidate.row % _CALIBRATION_INTERVAL == 0 for candidate in candidates], bool
    )
    if holdout.all() or not holdout.any():
        raise ValueError("the examples hold too few candidates to learn from")
    forest = BoostedTrees.fit(
        features[~holdout], labels[~holdout], trees=60, depth=5, rate=0.3
    )
    margins = forest.margins(features[holdout])
    intercept, slope = fit_lasso_logistic(
        margins[:, None], labels[holdout], _CALIBRATION_PENALTY
    )
    probs = sigmoid(intercept + slope * margins)
    kinds = np.array([candidate.kind for candidate in candidates])[holdout]
    thresholds = {
        kind: _select_threshold(
            probs[kinds == kind], labels[holdout][kinds == kind], min_precision
        )
        for kind in PII_KINDS
    }
    return PiiModel(forest, float(intercept), float(slope), thresholds)


def detect_pii_spans(text: Column, model: PiiModel) -> Column:
    """Detect PII as an array of ``(kind, start, end, strict, probability)`` structs.

    Offsets are in code points, end exclusive. Texts are never truncated, and null or empty texts
    have no spans. The result is independent of other rows and columns. Only strict spans of
    different kinds can overlap.
    """

    def detect(texts: pa.Array) -> pa.Array:
        return pa.array(model.detect(texts), pa.list_(_SPAN_TYPE))

    return arrow_udf(detect, from_arrow_type(pa.list_(_SPAN_TYPE)))(text)


def redact_pii(text: Column, model: PiiModel) -> Column:
    """Replace each PII span with a placeholder such as ``[EMAIL]``. Nulls are preserved."""

    def redact(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact, texts.to_pylist(), model.detect(texts)), pa.string()
        )

    return arrow_udf(redact, "string")(text)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's strict matches (counts by kind, checksum) and all detected spans."""
    docs = read_corpus(spark, data_dir)
    model = fit_pii_model(generate_synthetic_examples(docs))
    strict_spans = F.filter("found", lambda span: span.strict)

    def count_matches(kind: str) -> Column:
        return size(F.filter(strict_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    def format_spans(spans: Column | str) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return concat_ws(",", entries)

    return docs.select(
        "doc_id", detect_pii_spans(col("text"), model).alias("found")
    ).select(
        "doc_id",
        *(count_matches(r.kind).alias(f"n_{r.kind}") for r in RECOGNIZERS if r.strict),
        sha2(format_spans(strict_spans), 256).alias("base_sha256"),
        format_spans("found").alias("spans"),
    )


def _select_threshold(
    probs: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    for threshold in [0.5, *np.unique(probs[probs > 0.5]).tolist()]:
        selected_labels = labels[probs >= threshold]
        if selected_labels.sum() >= min_precision * len(selected_labels):
            return threshold
    return float("inf")


def _resolve_overlaps(scored: list[tuple[Candidate, float]]) -> list[dict]:
    """Keep all strict spans. Resolve other overlaps by longest span, then highest probability."""
    covered = bytearray(max((span.end for span, _ in scored), default=0))
    selected = []
    scored.sort(
        key=lambda entry: (
            not entry[0].strict,
            entry[0].start - entry[0].end,
            -entry[1],
        )
    )
    for span, prob in scored:
        if span.strict or not any(covered[span.start : span.end]):
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
            selected.append(vars(span) | {"probability": float(prob)})
    return sorted(
        selected, key=lambda span: (PII_KINDS.index(span["kind"]), span["start"])
    )


def _redact(text: str | None, spans: list[dict]) -> str | None:
    if not spans:
        return text
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["end"] > cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
            cursor = span["end"]
    return "".join([*parts, text[cursor:]])
