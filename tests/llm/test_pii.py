"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import re
from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, size

from linemill.llm.corpus import read_corpus
from linemill.llm.pii import (
    fit_pii_model,
    personal_data_report,
    detect_pii_spans,
    redact_pii,
)
from linemill.llm.pii_candidates import generate_candidates
from linemill.llm.pii_examples import generate_synthetic_examples
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support import apply_column_function, collect_sorted_rows

FRAGMENTS = [
    *"a@._-+ ()\né0",
    "b.c",
    "25",
    "256",
    "1.2.",
    "4111 1111",
    "555 01",
    "\U0001f600",
]


def passes_luhn(digits):
    doubled = [int(d) * (1 + index % 2) for index, d in enumerate(reversed(digits))]
    return sum(n - 9 * (n > 9) for n in doubled) % 10 == 0


def find_expected_pii_spans(text):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    for kind, pattern in patterns.items():
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            valid = {
                "email": True,
                "ip": all(
                    int(octet) <= 255 for octet in re.findall("[0-9]+", match[0])
                ),
                "card": 13 <= len(digits) <= 19 and passes_luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }
            if valid[kind]:
                yield kind, *match.span()


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(
        spark,
        [
            *make_edge_case_rows(),
            *((n, generate_text(Random(n), 60)) for n in range(300)),
        ],
    )


@pytest.fixture(scope="module")
def model(corpus):
    return fit_pii_model(generate_synthetic_examples(corpus))


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=10).map("".join))
def test_strict_candidates_match_reference_regexes(text):
    candidates = [candidate for candidate, _ in generate_candidates(pa.array([text]))]
    assert [(c.kind, c.start, c.end) for c in candidates if c.strict] == list(
        find_expected_pii_spans(text)
    )


def test_high_precision_and_recall_on_unseen_examples(corpus, model):
    examples = generate_synthetic_examples(corpus, 1500, seed=1)
    predictions = model.detect(pa.array([text for text, _ in examples]))
    actual = {
        (n, s["kind"], s["start"], s["end"])
        for n, spans in enumerate(predictions)
        for s in spans
    }
    expected = {(n, *span) for n, (_, spans) in enumerate(examples) for span in spans}
    assert len(actual & expected) > 0.93 * max(len(actual), len(expected))


def test_redaction_depends_on_context(spark, model):
    cases = {
        "é write to nobody [at] example [dot] org soon": "é write to [EMAIL] soon",
        "She was born on 1984-03-12 in town": "She was born on [BIRTH_DATE] in town",
        "It was released 1984-03-12 in town": "It was released 1984-03-12 in town",
        "Please call 2025550143 today": "Please call [PHONE] today",
        "Your order 2025550143 is late": "Your order 2025550143 is late",
        "card 4111 1111 1111 1111 12 and 192.0.2.7": "card [CARD] 12 and [IP]",
        "": "",
        None: None,
    }
    assert apply_column_function(
        spark, lambda text: redact_pii(text, model), cases
    ) == list(cases.values())


def test_edge_cases_have_no_spans_and_long_texts_are_fully_scanned(spark, model):
    long_text = "a" * 500_000 + " " + "1" * 200_000 + " nobody@example.org 192.0.2.7"
    span_count = size(detect_pii_spans(col("text"), model))
    counts = collect_sorted_rows(
        documents(spark, [*make_edge_case_rows(), (99, long_text)]).select(span_count)
    )
    assert counts == [(0,)] * len(make_edge_case_rows()) + [(2,)]
    assert collect_sorted_rows(documents(spark, []).select(span_count)) == []
    assert len(generate_synthetic_examples(documents(spark, []), 10)) == 10


def test_report_includes_all_strict_spans_without_flagging_clean_documents(
    spark, sample_dir
):
    texts = dict(read_corpus(spark, sample_dir).select("doc_id", "text").collect())
    report = personal_data_report(spark, sample_dir).collect()
    assert len(report) == len(texts)
    for row in report:
        expected_spans = [
            ":".join(map(str, span))
            for span in find_expected_pii_spans(texts[row.doc_id])
        ]
        assert row.base_sha256 == sha256(",".join(expected_spans).encode()).hexdigest()
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(expected_spans)
        assert set(expected_spans) <= set(row.spans.split(","))
        assert expected_spans or not row.spans or "555-" in texts[row.doc_id]
