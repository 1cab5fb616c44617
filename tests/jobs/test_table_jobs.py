"""Tests for jobs that load text files into tables and update them. All input is synthetic."""

import hashlib
import os
from datetime import UTC, datetime

import pytest

from linemill.jobs import JobError, run_job
from linemill.sources.whole_files import describe_files, blocks_to_lines
from tests.support import (
    make_line_rows,
    collect_sorted_rows,
    session_settings,
    make_weather_line,
    write_files,
    write_line_table,
    written_plans,
)

OLD = datetime(1999, 12, 31, 23)
NEW = datetime(2000, 1, 1, 0)


@pytest.fixture
def run(spark, tmp_path_factory, tmp_path):
    """Return a job runner that takes ``{file: lines}`` and reuses one output directory."""

    def run_with_files(name, files, **options):
        source = write_files(tmp_path_factory.mktemp("source"), files)
        return run_job(spark, name, [source], f"{tmp_path}/out", **options)

    return run_with_files


def test_ingest_upserts_by_file_name(run):
    files = {
        "a/x y+%.txt": ["a"],
        "b/x y+%.txt": ["b"],
        "c/x y+%.txt": [],
        "a/footxt": ["old"],
    }
    stored_df = run("bulk_text_ingest", files | {"a/no.csv": ["1"], "a/no.TXT": ["1"]})
    assert collect_sorted_rows(stored_df.select("file_name", "content")) == [
        ("footxt", b"old\n"),
        ("x y+%.txt", b"b\n"),
    ]
    for _ in range(2):
        stored_df = run(
            "bulk_text_ingest", {"footxt": ["new\r"], "z.csv": ["z"]}, name_pattern=".*"
        )
        assert collect_sorted_rows(stored_df.select("file_name", "content")) == [
            ("footxt", b"new\r\n"),
            ("x y+%.txt", b"b\n"),
            ("z.csv", b"z\n"),
        ]


def test_ingest_splits_oversized_file_into_blocks(spark, tmp_path, as_if_large):
    files = {
        "in/huge.txt": [f"été {n}" * 40 for n in range(2000)],
        "in/small.txt": ["x"],
    }
    write_line_table(tmp_path / "lines.parquet", make_line_rows(files)[::-1])
    stored_df = run_job(
        spark, "bulk_text_ingest", [f"{tmp_path}/lines.parquet"], f"{tmp_path}/out"
    )
    assert stored_df.count() > 4
    contents = {
        path: "".join(f"{line}\n" for line in files[path]).encode() for path in files
    }
    assert collect_sorted_rows(describe_files(stored_df)) == [
        (
            path.removeprefix("in/"),
            "in",
            len(content),
            hashlib.sha256(content).hexdigest(),
        )
        for path, content in contents.items()
    ]
    unpacked_lines = [
        line for *_, line in collect_sorted_rows(blocks_to_lines(stored_df))
    ]
    assert unpacked_lines == [*files["in/huge.txt"], "x"]


def test_unpacked_lines_match_source_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.txt").write_bytes(b"one\r\n\ntwo\rthree")
    (tmp_path / "in/b.txt").write_bytes(b"\n")
    run_job(spark, "bulk_text_ingest", [f"{tmp_path}/in"], f"{tmp_path}/store")
    unpacked_df = run_job(
        spark, "unpack_files", [f"{tmp_path}/store"], f"{tmp_path}/a.parquet"
    )
    loaded_df = run_job(
        spark, "load_lines", [f"{tmp_path}/in"], f"{tmp_path}/b.parquet"
    )
    assert (
        collect_sorted_rows(unpacked_df)
        == collect_sorted_rows(loaded_df.drop("received_at"))
        and loaded_df.count() == 5
    )


def test_store_and_restore_round_trip_any_file_name_and_size(spark, tmp_path):
    files = {
        "_b.txt": b"one\r\ntwo\r\r\n\nlong line",
        ".c.txt": "é😀\n".encode(),
        "a %+.txt": b"",
    }
    files["bytes.txt"] = bytes(range(256))
    for name, content in files.items():
        (tmp_path / "in %/deep").mkdir(parents=True, exist_ok=True)
        (tmp_path / "in %/deep" / name).write_bytes(content)
    with (tmp_path / "in %/unmatched.zip").open("wb") as sparse_file:
        sparse_file.truncate(3 * 2**30)
    store_dir = f"{tmp_path}/store"
    restore_dir = tmp_path / "restored"
    write_files(restore_dir, {"stale.txt": ["old"]})
    with session_settings(spark, {"spark.sql.sources.binaryFile.maxLength": "10"}):
        for block_size in (3, 4):
            blocks_df = run_job(
                spark,
                "file_store",
                [f"{tmp_path}/in*"],
                store_dir,
                block_bytes=block_size,
            )
    checksums_df = run_job(spark, "file_restore", [store_dir], str(restore_dir))
    assert {file.name: file.read_bytes() for file in restore_dir.glob("*txt")} == files
    assert collect_sorted_rows(checksums_df) == collect_sorted_rows(
        describe_files(blocks_df).drop("folder")
    )
    lines_df = blocks_to_lines(blocks_df.filter("file_name <> 'bytes.txt'"))
    assert [line for *_, line in collect_sorted_rows(lines_df)] == [
        "é😀",
        "one",
        "two",
        "",
        "",
        "long line",
    ]


def test_load_lines_sets_received_at_to_file_mtime(spark, tmp_path):
    source = write_files(tmp_path / "in", {"r.txt": ["s 200001010000 1"]})
    os.utime(f"{source}/r.txt", (0, NEW.replace(tzinfo=UTC).timestamp()))
    assert (
        run_job(spark, "load_lines", [source], f"{tmp_path}/out").first().received_at
        == NEW
    )


def test_reading_archive_output_is_valid_weather_input(spark, run, tmp_path):
    readings = [
        "00007 200001010030 9",
        "00007 200001010010 -5",
        "00007 200001010010 +04",
    ]
    readings += [
        "00007 200001010000 -9999",
        "00007 199912312300 99999",
        "7 200001010000 1",
    ]
    with pytest.raises(JobError, match="bad_station"):
        run("reading_archive", {"feed": readings}, strict=True)
    run("reading_archive", {"feed": readings})
    assert (tmp_path / "out/hrly_00007.txt").read_text().splitlines() == [
        "1999 12 31 23 99999" + " -9999" * 7,
        "2000 01 01 00     4" + " -9999" * 7,
    ]
    loaded_df = run_job(spark, "weather_load", [f"{tmp_path}/out"], f"{tmp_path}/table")
    assert collect_sorted_rows(loaded_df.select("obs_hour", "temperature")) == [
        (OLD, 99999),
        (NEW, 4),
    ]


def test_file_listing_reports_sizes(run):
    listing_df = run("file_listing", {"a.txt": ["é", "", "abc"]}).drop("folder")
    assert collect_sorted_rows(listing_df) == [("a.txt", 3, 0, 8, 3)]


def test_reports_read_loaded_feeds_from_data_dir(spark, tmp_path):
    source = write_files(
        tmp_path / "in", {"hits/h": ["a 1", "a x"], "payroll/p": ["d -2", "d"]}
    )
    data_dir = f"{tmp_path}/data"
    for feed in ("hits", "payroll"):
        table_path = f"{data_dir}/number_lines.parquet"
        run_job(spark, "load_lines", [f"{source}/{feed}"], table_path, feed=feed)

    extremes_df = run_job(
        spark, "dept_amount_extremes", [data_dir], f"{tmp_path}/extremes"
    )
    assert collect_sorted_rows(extremes_df) == [("d", 1, -2, -2, 1)]
    assert run_job(spark, "feed_audit", [data_dir], f"{tmp_path}/audit").count() == 4
    quarantine_df = spark.read.parquet(f"{tmp_path}/audit/quarantine")
    assert collect_sorted_rows(
        quarantine_df.select("feed", "line_id", "line", "status")
    ) == [
        ("hits", 2, "a x", "bad_number"),
        ("payroll", 2, "d", "short"),
    ]


def test_every_weather_line_is_loaded_or_quarantined(spark, run, tmp_path):
    lines = [
        make_weather_line(OLD, 1),
        "",
        make_weather_line(NEW, -9999),
        make_weather_line(NEW, "1x"),
    ]
    loaded_df = run("weather_load", {"hrly_00007.txt": lines})
    assert collect_sorted_rows(
        loaded_df.select("line_id", "station", "temperature")
    ) == [
        (1, "00007", 1),
        (3, "00007", None),
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/outcome=quarantined")
    assert collect_sorted_rows(
        quarantine_df.select("line_id", "file_name", "line", "reason")
    ) == [
        (2, "hrly_00007.txt", "", "blank"),
        (4, "hrly_00007.txt", lines[3], "bad_number"),
    ]

    run("weather_load", {"hrly_00007.txt": lines[:1]})
    assert list(tmp_path.glob("out/*/*")) == [
        tmp_path / "out/outcome=accepted/obs_year=1999"
    ]


@pytest.mark.parametrize(
    ("name", "table"),
    [("weather_load", "weather_lines"), ("top_clicks", "number_lines")],
)
def test_full_scan_shuffles_once_without_sort_aggregate(
    spark, sample_dir, tmp_path, name, table
):
    with written_plans() as plans:
        run_job(spark, name, [f"{sample_dir}/{table}.parquet"], f"{tmp_path}/out")
    [[first_plan, *_]] = plans.values()
    assert first_plan.count("Exchange") == 1 and "SortAggregate" not in first_plan


def test_daily_summary_uses_last_line_per_hour(run):
    daily_df = run(
        "weather_daily",
        {"hrly_00007.txt": [make_weather_line(NEW, 1), make_weather_line(NEW, 5)]},
    )
    assert collect_sorted_rows(daily_df) == [("00007", NEW.date(), 1, 5, 5, 5.0)]


def test_corrections_override_base_lines_regardless_of_order_or_reruns(run):
    base = {
        "hrly_00007.txt": [make_weather_line(OLD, 1)],
        "hrly_00008.txt": [make_weather_line(OLD, 2)],
    }
    corrections = {
        "hrly_00007.txt": [make_weather_line(OLD, -9999), make_weather_line(NEW, 3)]
    }
    run("weather_merge", corrections, corrections=True)
    for files in (base, corrections, base):
        assert collect_sorted_rows(
            run("weather_merge", files, corrections=files is corrections)
        ) == [
            ("00007", OLD, None, "updated"),
            ("00007", NEW, 3, "inserted"),
            ("00008", OLD, 2, "base"),
        ]


def test_replayed_delivery_does_not_overwrite_later_corrections(run):
    first_batch = ["", "", make_weather_line(OLD, 1)]
    second_batch = [make_weather_line(OLD, 2)]
    for lines, temperature in [(first_batch, 1), (second_batch, 2), (first_batch, 2)]:
        merged_df = run("weather_merge", {"hrly_00007.txt": lines}, corrections=True)
        assert collect_sorted_rows(merged_df) == [
            ("00007", OLD, temperature, "inserted")
        ]
    merged_df = run(
        "weather_merge",
        {"hrly_00007.txt": first_batch},
        corrections=True,
        delivery="undo",
    )
    assert collect_sorted_rows(merged_df) == [("00007", OLD, 1, "inserted")]


def test_inverted_index_applies_incremental_adds_and_deletes(spark, run, tmp_path):
    run(
        "index_add",
        {"a": ["red fox"], "b": ["red hen"], "empty": [""]},
        delivery="monday",
    )
    for _ in range(2):
        run("index_add", {"a": ["Red"], "c": ["fox fox"]}, delivery="tuesday")
    postings_df = run("index_withdraw", {"names": ["b", "unknown"]})
    assert collect_sorted_rows(postings_df) == [
        ("fox", "a", 1),
        ("fox", "c", 2),
        ("red", "a", 2),
    ]

    paths = [f"{tmp_path}/out"], f"{tmp_path}/hits"
    hits_df = run_job(
        spark, "index_search", *paths, searches=["FOX", "red fox", "hen", ""]
    )
    assert collect_sorted_rows(hits_df.drop("score")) == [
        ("FOX", 1, "c"),
        ("FOX", 2, "a"),
        ("red fox", 1, "a"),
        ("red fox", 2, "c"),
    ]


def test_phrases_of_any_length_are_found_within_lines(spark, run, tmp_path):
    run("positions_build", {"a": ["la La\tla di", "la", "di la la"]})

    def find_positions(phrase):
        paths = [f"{tmp_path}/out"], f"{tmp_path}/found"
        matches_df = run_job(spark, "positions_search", *paths, phrase=phrase)
        return collect_sorted_rows(matches_df.select("line_id", "word_no"))

    assert find_positions("di") == [(1, 4), (3, 1)]
    assert find_positions("LA la") == [(1, 1), (1, 2), (3, 2)]
    assert find_positions("la la di") == [(1, 2)]
    assert find_positions("la di la") == []


def test_stored_sketches_count_distinct_addresses_across_files(spark, run, tmp_path):
    sketches_df = run(
        "address_sketches", {"a": ["a@x.test", "b@x.test"], "b": [" A@X.test"]}
    )
    assert sketches_df.count() == 2
    estimates_df = run_job(
        spark, "address_estimates", [f"{tmp_path}/out"], f"{tmp_path}/estimates"
    )
    assert collect_sorted_rows(estimates_df) == [("x", 3, 2)]
