"""End-to-end tests for jobs that read and write text files. All input is synthetic, including malformed lines."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from linemill.jobs import run_job
from linemill.jobs.malformed import MALFORMED_FOLDER, MalformedLineError
from linemill.sources.lines import number_lines
from tests.support import (
    collect_sorted_rows,
    session_settings,
    make_weather_line,
    write_files,
    read_output_lines,
)

STATIONS = ["1 A x", "1 B y", "2 C z", "bad"]
READINGS = ["1 t1 10", "2 t2 20", "3 t3 30", "01 t4 40", "2 t5"]


def make_weather_lines(*temperatures):
    return [
        make_weather_line(datetime(2000, 1, 1), temperature)
        for temperature in temperatures
    ]


def make_exam_lines(*results):
    return ["<tab>".join(map(str, result)) for result in results]


@pytest.fixture
def output(tmp_path) -> Path:
    return tmp_path / "output"


@pytest.fixture
def run(spark, tmp_path, output):
    """Return a job runner that takes each input as a list of lines or as ``{file: lines}``.

    The output directory is seeded with stale files to simulate an interrupted run.
    """
    write_files(
        output, {"part-99999": ["stale"], "_temporary/0/part-0": ["unfinished"]}
    )

    def run_with_inputs(name, *inputs, **options):
        paths = [
            write_files(
                tmp_path / f"in{n}",
                files if isinstance(files, dict) else {"a.txt": files},
            )
            for n, files in enumerate(inputs)
        ]
        return run_job(spark, name, paths, str(output), **options)

    return run_with_inputs


def read_lines_by_partition(output):
    return {
        partition_dir.name: read_output_lines(partition_dir)
        for partition_dir in output.glob("*=*")
    }


UNORDERED_JOBS = {
    "word_count": ([["a A  a,", "", "a"]], ["A\t1", "a\t2", "a,\t1"]),
    "inverted_index": (
        [{"f 1": ["Hi hi a:b"], "x/f%2": ["hi"], "y/f%2": ["HI"]}],
        ["a:b\tf 1:1", "hi\tf 1:2 f%2:2"],
    ),
    "anagram_groups": (
        [["tea", "eat", "eat", "Tea"]],
        ["Tae\tTea", "aet\teat,eat,tea"],
    ),
    "cited_by_lists": (
        [["2,9", "1,9", "1,9", "3,8,7", "4"]],
        ["\t4", "8,7\t3", "9\t1,1,2"],
    ),
    "word_length_profile": ([["b a 😀", "to"]], ["1\t3\ta\t😀", "2\t1\tto\tto"]),
    "salary_range": (
        [["j mid 15-30k", "j mid 8k-12k", "j new 1.5-2k"]],
        ["mid\t8-30k", "new\t15-2k"],
    ),
    "key_mean": ([["x 1", "x 2", "y -3", "z 1e7"]], ["x\t1.5", "y\t-3.0", "z\t1.0E7"]),
    "dept_max": (
        [["d -5", "d -2", "e 9007199254740993"]],
        ["d\t0", "e\t9007199254740993"],
    ),
    "station_mean_temperature": (
        [
            {
                "hrly_00001.txt": make_weather_lines(-3, -4, -9999),
                "hrly_00002.txt": make_weather_lines(-9999),
            }
        ],
        ["00001\t-3"],
    ),
    "overall_mean_temperature": (
        [make_weather_lines(200, 100)],
        ["weatherStationId\t150"],
    ),
    "station_lookup_join": (
        [STATIONS, READINGS],
        ["1\tB\ty\tt1\t10", "2\tC\tz\tt2\t20"],
    ),
    "station_many_to_many_join": (
        [STATIONS, READINGS],
        ["1\tA\tx\tt1\t10", "1\tB\ty\tt1\t10", "2\tC\tz\tt2\t20"],
    ),
    "station_name_join": (
        [STATIONS, READINGS],
        ["1\tA\tt1\t10", "1\tB\tt1\t10", "2\tC\tt2\t20"],
    ),
    "station_prefiltered_join": (
        [["2 - -", "2 - -", "3 - -", "1"], STATIONS, READINGS],
        ["2\tC\tz\tt2\t20"],
    ),
    "score_export": (
        [["", *make_exam_lines(("a\tb", "x", "", 9))]],
        ["2\ta\\tb\t\\N\t\t9"],
    ),
}


@pytest.mark.parametrize("name", UNORDERED_JOBS)
def test_job_writes_expected_lines(run, output, name):
    inputs, expected = UNORDERED_JOBS[name]
    run(name, *inputs)
    assert sorted(read_output_lines(output)) == expected
    assert not (output / "_temporary").exists()


def test_overall_mean_is_empty_when_all_temperatures_are_missing(run, output):
    assert (
        collect_sorted_rows(run("overall_mean_temperature", make_weather_lines(-9999)))
        == []
    )
    assert read_output_lines(output) == []


def test_citation_separator_is_configurable(run, output):
    run("cited_by_lists", ["a,b -> c"], separator=" -> ")
    assert read_output_lines(output) == ["c\ta,b"]


def test_addresses_are_partitioned_by_provider(run, output):
    run(
        "mail_provider_routing",
        ["a@x.test", "a@x.test", "a.b@x.test", "www.y.test", "a@.test"],
    )
    assert read_lines_by_partition(output) == {
        "provider=x": ["a@x.test\t2"],
        "provider=www": ["www.y.test\t1"],
        "provider=~": ["a@.test\t1"],
    }


def test_profiles_are_partitioned_by_metric(run, output):
    run("profile_metric_routing", ["u x 007 1.2M 3 extra", "v x 1"])
    assert read_lines_by_partition(output) == {
        "metric=follower": ["u\t007"],
        "metric=friend": ["u\t1.2M"],
        "metric=statuses": ["u\t3"],
    }


def test_top_scorers_are_partitioned_by_age_band(run, output):
    results = [
        ("a", 20, "m", 1),
        ("b", 21, "m", 2),
        ("c", 50, "m", 3),
        ("d", 51, "m", 4),
    ]
    run(
        "top_scorer_by_age_band",
        make_exam_lines(*results, ("e", 40, "f", 1), ("e", 30, "f", 1)),
    )
    assert read_lines_by_partition(output) == {
        "age_band=0": ["a\tage-20\tgender-m\tscore-1"],
        "age_band=1": ["e\tage-30\tgender-f\tscore-1", "c\tage-50\tgender-m\tscore-3"],
        "age_band=2": ["d\tage-51\tgender-m\tscore-4"],
    }


def test_top_search_index_is_partitioned_by_gender(run, output):
    run("top_search_index", ["d other 2", "b male 9", "a male 9", "c female 1"])
    assert read_lines_by_partition(output) == {
        "bucket=0": ["c\tfemale\t1"],
        "bucket=1": ["a\tmale\t9", "d\tother\t2"],
    }


def test_top_clicks_breaks_ties_by_last_line_across_files(run, output):
    run(
        "top_clicks",
        {"1.txt": ["a 5", "b 9", "x 7", "e  7 ", "d 1"], "2.txt": ["c\t009"]},
    )
    assert read_output_lines(output) == ["a 5", "e  7 ", "c\t009"]


def test_global_sort_orders_rows_across_part_files(spark, run, output, as_if_large):
    lines = [
        "007",
        "+7",
        *(str(n * n % 1009 - 500) for n in range(2000)),
        *["0"] * 1000,
    ]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        numbered_df = number_lines(run("global_sort", lines))
    expected = sorted((int(line), line) for line in lines)
    assert len(list(output.glob("part-*"))) > 4
    assert read_output_lines(output) == [
        f"{number}\t{line}" for number, line in expected
    ]
    assert collect_sorted_rows(numbered_df) == [
        (position, *row) for position, row in enumerate(expected, start=1)
    ]


def test_secondary_sort_partitions_by_key_parity(run, output):
    run("secondary_sort", ["10 1", "2 5", " 2", "-1 3", "1 1", ""])
    assert read_lines_by_partition(output) == {
        "bucket=0": ["2\t0", "2\t5", "10\t1"],
        "bucket=1": ["-1\t3", "1\t1"],
    }


@pytest.mark.parametrize("name", ["dept_max", "secondary_sort"])
def test_malformed_lines_are_quarantined(run, output, name):
    assert run(name, ["1 1", "1 x", "1 x", ""]).count() == 1
    quarantined = [
        json.loads(line) for line in read_output_lines(output / MALFORMED_FOLDER)
    ]
    assert {(r["file_name"], r["status"], r["line"]) for r in quarantined} == {
        ("a.txt", "bad_number", "1 x")
    }
    assert sum(record["copies"] for record in quarantined) == 2


@pytest.mark.parametrize(
    "name",
    [
        "salary_range",
        "top_scorer_by_age_band",
        "top_search_index",
        "station_mean_temperature",
        "overall_mean_temperature",
        "key_mean",
        "dept_max",
        "top_clicks",
        "global_sort",
        "secondary_sort",
    ],
)
def test_strict_mode_fails_before_modifying_output(run, output, name):
    with pytest.raises(MalformedLineError, match="a.txt: .* 'nonsense'"):
        run(name, ["", "nonsense"], strict=True)
    assert read_output_lines(output) == ["stale"]


def test_strict_mode_accepts_blank_lines(run):
    assert collect_sorted_rows(
        run("dept_max", ["d -5", " "], floor=-9, strict=True)
    ) == [("d", -5)]
