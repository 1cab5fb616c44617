"""Tests for job chaining and output comparison."""

import json

import pytest

from linemill.jobs import run_job
from linemill.jobs.chains import ChainError
from tests.support import collect_sorted_rows, write_files, read_output_lines


@pytest.fixture
def run_chain(spark, tmp_path):
    """Return a function that runs top_clicks per file, then again on that step's output."""

    def run(files, **options):
        input_dir = write_files(tmp_path / "in", files)
        leaders_dir = f"{tmp_path}/leaders"
        per_file_step = {
            "inputs": [input_dir],
            "output": leaders_dir,
            "options": {"per_file": True, **options},
        }
        merge_step = {"inputs": [leaders_dir], "output": f"{tmp_path}/merged"}
        steps = [{"name": "top_clicks", **step} for step in (per_file_step, merge_step)]
        (tmp_path / "steps.json").write_text(json.dumps(steps))
        return run_job(spark, "chain", [f"{tmp_path}/steps.json"], f"{tmp_path}/report")

    return run


def test_chain_step_reads_previous_step_output(run_chain, tmp_path):
    report = run_chain({"a": ["p 9", "﻿q 5", "r 1", "s 7", "t 7"], "b": ["u 9", "v x"]})
    assert [outcome for *_, outcome in collect_sorted_rows(report)] == ["succeeded"] * 2
    assert read_output_lines(tmp_path / "leaders") == ["﻿q 5", "t 7", "p 9", "u 9"]
    assert read_output_lines(tmp_path / "merged") == ["﻿q 5", "t 7", "u 9"]


def test_chain_stops_at_first_failure_and_reports_it(run_chain, tmp_path):
    with pytest.raises(ChainError, match="step 1, top_clicks"):
        run_chain({"a": ["v x"]}, strict=True)
    report = read_output_lines(tmp_path / "report")
    assert report == ["1\ttop_clicks\trefused", "2\ttop_clicks\tnot_run"]
    assert not (tmp_path / "merged").exists()


def test_outputs_are_compared_as_multisets_of_lines(spark, tmp_path):
    def run_comparison(dir_name, files):
        old_dir = write_files(
            tmp_path / "old", {"1": ["a\t1", "a\t1", "b"], "2": ["a\t2", ""]}
        )
        new_dir = write_files(tmp_path / dir_name, files)
        key_diffs = collect_sorted_rows(
            run_job(spark, "compare_outputs", [old_dir, new_dir], f"{tmp_path}/report")
        )
        unmatched = sorted(read_output_lines(tmp_path / "report/unmatched"))
        return key_diffs, unmatched, read_output_lines(tmp_path / "report/verdict")

    assert run_comparison("changed", {"1": ["a\t2", "c\t1", "a\t1", ""]}) == (
        [
            ("a", 3, 2, 2, "changed"),
            ("b", 1, 0, 0, "only_old"),
            ("c", 0, 1, 0, "only_new"),
        ],
        ["new\t1\tc\t1", "old\t1\ta\t1", "old\t1\tb"],
        ["different"],
    )
    assert run_comparison("same", {"x": ["", "b", "a\t1", "a\t2", "a\t1"]}) == (
        [],
        [],
        ["equal"],
    )
