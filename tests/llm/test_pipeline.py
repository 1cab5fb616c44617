"""Tests for the corpus pipeline, using synthetic documents that exercise every stage."""

from collections import Counter
from random import Random

from corpus_pipeline import STAGES, run
from linemill.llm.corpus import read_corpus
from linemill.runtime.scratch import materialize
from linemill.runtime.session import create_local_dataframe
from tests.llm.support import documents, make_edge_case_rows, generate_text


def write_corpus(spark, data_dir, rows, labels):
    documents(spark, rows, ", source string").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels_df = create_local_dataframe(spark, labels, "doc_id bigint, quality int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_outputs_expected_documents(spark, tmp_path):
    rng = Random(0)
    texts = {n: generate_text(rng, 150) for n in range(90)}
    texts |= {n: generate_text(rng, 150).replace(" ", "### ") for n in range(100, 130)}
    texts |= {200: texts[1], 300: texts[2] + " the end."}
    rows = [(n, text, "ab"[n % 2]) for n, text in texts.items()]
    data_dir = write_corpus(
        spark, tmp_path, rows, [(n, int(n < 100)) for n in range(130)]
    )

    docs_df, id_counts_by_stage = read_corpus(spark, data_dir), []
    expected_dtypes = docs_df.dtypes
    for _, stage in STAGES:
        assert docs_df.dtypes == expected_dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
        id_counts_by_stage.append(Counter(row.doc_id for row in docs_df.collect()))
    filtered, exact_deduped, near_deduped, mixed, encoded = id_counts_by_stage
    assert filtered == Counter([*range(90), 200, 300])
    assert filtered - exact_deduped == Counter(
        [1]
    ) and exact_deduped - near_deduped == Counter([300])
    assert {mixed[n] for n in near_deduped if n % 2} == {1, 2}
    assert {mixed[n] for n in near_deduped if not n % 2} == {0, 1}
    assert encoded == mixed


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    data_dir = write_corpus(
        spark, tmp_path, [(*row, None) for row in make_edge_case_rows(5000)], []
    )
    encoded = run(spark, data_dir).collect()
    expected_ids = [5, 7, 8, 9, 9, None, -(2**62), 2**62 + 1]
    assert Counter(row.doc_id for row in encoded) == Counter(expected_ids)
    assert all(row.parity and row.round_trip for row in encoded)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert run(spark, write_corpus(spark, tmp_path, [], [])).count() == 0
