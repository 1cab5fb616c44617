"""Tests for launching jobs by name."""

import pytest

from linemill.jobs import JOBS
from linemill.jobs.launcher import (
    FAILED,
    REFUSED,
    SUCCEEDED,
    Request,
    launch_job,
    launch_jobs,
    main,
)
from tests.support import collect_sorted_rows, write_files, read_output_lines


@pytest.fixture
def texts(tmp_path):
    return write_files(tmp_path / "texts", {"a.txt": ["x 1", "y 2", "y 3"]})


def test_unknown_job_name_logs_available_jobs(spark, texts, tmp_path, caplog):
    assert launch_job(spark, "no_such_job", [texts], f"{tmp_path}/out") == REFUSED
    assert all(name in caplog.text for name in JOBS)
    assert not (tmp_path / "out").exists()


def test_job_does_not_overwrite_its_input(spark, texts, tmp_path):
    assert launch_job(spark, "word_count", [texts], str(tmp_path)) == REFUSED
    assert (tmp_path / "texts/a.txt").exists()


def test_invalid_arguments_are_rejected(spark, texts, tmp_path):
    assert launch_job(spark, "word_count", [texts, texts], f"{tmp_path}/out") == REFUSED
    assert (
        launch_job(spark, "word_count", [texts], f"{tmp_path}/out", colour="red")
        == REFUSED
    )


@pytest.mark.parametrize("name", ["word_count", "unpack_files"])
def test_missing_input_fails_and_preserves_existing_output(spark, tmp_path, name):
    output = write_files(tmp_path / "out", {"part-0": ["earlier"]})
    assert launch_job(spark, name, [f"{tmp_path}/missing"], output) == FAILED
    assert read_output_lines(output) == ["earlier"]


def test_launch_jobs_continues_after_failure(spark, texts, tmp_path):
    names = ["word_count", "no_such_job", "dept_max"]
    report_df = launch_jobs(
        spark, [Request(name, [texts], f"{tmp_path}/out") for name in names]
    )
    assert collect_sorted_rows(report_df) == [
        (1, "word_count", True, 5),
        (2, "no_such_job", False, 5),
        (3, "dept_max", True, 2),
    ]


@pytest.mark.usefixtures("spark")
def test_cli_forwards_options_to_job(texts, tmp_path):
    assert (
        main(["top_clicks", texts, f"{tmp_path}/out", "--count", "2", "--strict"])
        == SUCCEEDED
    )
    assert read_output_lines(tmp_path / "out") == ["y 2", "y 3"]


def test_cli_rejects_unknown_job_name(capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["no_such_job"])
    assert exc_info.value.code == REFUSED
    assert "word_count" in capsys.readouterr().err


def test_cli_help_prints_summary_for_every_job(capsys):
    for name, job in JOBS.items():
        with pytest.raises(SystemExit) as exc_info:
            main([name, "--help"])
        assert exc_info.value.code == SUCCEEDED
        assert job.summary in capsys.readouterr().out
