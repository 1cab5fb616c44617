"""End-to-end tests for corpus jobs with Parquet input and output. All texts and addresses are synthetic."""

import pytest

from linemill.jobs import run_job
from linemill.llm import jobs
from linemill.llm.corpus import tokenizer_file
from linemill.llm.rule_ensemble import RuleEnsemble
from linemill.runtime.session import create_local_dataframe
from tests.support import collect_sorted_rows, write_files

ROWS = [
    (1, "write to nobody@example.org", "a", "http://example.org/ads/1", 1),
    (2, "Write to nobody@example.org", "b", "http://example.org/news", 1),
]


@pytest.fixture
def table(spark, tmp_path):
    schema = "doc_id bigint, text string, source string, url string, quality int"
    create_local_dataframe(spark, ROWS, schema).write.parquet(f"{tmp_path}/in")
    return f"{tmp_path}/in"


@pytest.mark.parametrize(
    ("function", "options", "column", "expected"),
    [
        (jobs.corpus_drop_copies, {}, "doc_id", [2]),
        (jobs.corpus_drop_near_copies, {"width": 1}, "doc_id", [1]),
        (jobs.corpus_cut_repeats, {"min_bytes": 9}, "kept", [b"W", b"w"]),
        (jobs.corpus_redact, {}, "text", ["Write to [EMAIL]", "write to [EMAIL]"]),
        (jobs.corpus_fingerprints, {"lanes": 8}, "length(fingerprint)", [64, 64]),
        (jobs.corpus_mix, {"weights": ["b=0.5"]}, "doc_id", [2, 2]),
        (
            jobs.corpus_encode_pieces,
            {"model": tokenizer_file("piece_bpe_32k.model")},
            "parity",
            [True, True],
        ),
        (
            jobs.corpus_token_files,
            {"tokenizer": tokenizer_file("byte_bpe_50k.json")},
            "sum(documents)",
            [2],
        ),
    ],
)
def test_job_runs_by_name(spark, table, tmp_path, function, options, column, expected):
    output_df = run_job(spark, function.__name__, [table], f"{tmp_path}/out", **options)
    assert collect_sorted_rows(output_df.selectExpr(column)) == list(zip(expected))


def test_url_filter_loads_rules_from_text_file(spark, table, tmp_path):
    rules_dir = write_files(
        tmp_path / "rules", {"list": ["", "block EXAMPLE.org/ads/"]}
    )
    filtered_df = run_job(
        spark, "corpus_filter_urls", [table, rules_dir], f"{tmp_path}/out"
    )
    assert collect_sorted_rows(filtered_df) == ROWS[1:]


def test_quality_filter_saves_model_in_output_dir(spark, table, tmp_path):
    filtered_df = run_job(
        spark, "corpus_filter_quality", [table, table], f"{tmp_path}/out"
    )
    assert collect_sorted_rows(filtered_df) == ROWS
    assert RuleEnsemble.from_json((tmp_path / "out/_model.json").read_text()).bias > 0
