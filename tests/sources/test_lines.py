"""Tests for reading lines and records from text files."""

import gzip

from linemill.sources.layouts import Field, SplitLayout
from linemill.sources.lines import read_lines
from linemill.sources.records import read_key_values, read_tagged
from tests.support import collect_sorted_rows, session_settings, write_files


def test_read_lines_accepts_file_directory_or_glob(spark, tmp_path):
    root = write_files(tmp_path, {"a.txt": ["1"], "b.csv": ["2"], "deep/c.txt": ["3"]})

    def read_sorted_lines(path):
        return sorted(row.line for row in read_lines(spark, path).collect())

    assert read_sorted_lines(f"{root}/a.txt") == ["1"]
    assert read_sorted_lines(root) == ["1", "2", "3"]
    assert read_sorted_lines(f"{root}/*.csv") == ["2"]


def test_read_lines_preserves_special_characters_in_paths(spark, tmp_path):
    root = write_files(tmp_path, {"x y%/a b+c%20.txt": ["1"], "k=v/plus+.txt": ["2"]})
    actual = {(row.folder, row.file_name) for row in read_lines(spark, root).collect()}
    assert actual == {
        (f"file:{root}/x y%", "a b+c%20.txt"),
        (f"file:{root}/k=v", "plus+.txt"),
    }


def test_read_lines_decompresses_gzip_and_strips_line_endings(spark, tmp_path):
    (tmp_path / "a.txt.gz").write_bytes(gzip.compress(b" one \r\n\ntwo"))
    lines = read_lines(spark, str(tmp_path), numbered=True)
    assert collect_sorted_rows(lines.select("line_id", "line")) == [
        (1, " one "),
        (2, ""),
        (3, "two"),
    ]


def test_read_lines_preserves_order_across_input_splits(spark, tmp_path, at_any_size):
    texts = [str(number) for number in range(1, 3001)]
    root = write_files(tmp_path, {"a.txt": texts[:100], "b.txt": texts[100:]})
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = read_lines(spark, root)
        assert lines.rdd.getNumPartitions() > 10
        assert [row.line for row in lines.orderBy("line_id").collect()] == texts
        numbered_df = read_lines(spark, root, numbered=True).select("line_id", "line")
    # With the config restored, a rescan would use different input splits, as after executor loss.
    assert collect_sorted_rows(numbered_df) == list(enumerate(texts, start=1))


def test_read_key_values_splits_on_first_separator(spark, tmp_path):
    root = write_files(tmp_path, {"a.txt": ["3;8;7", " 4", ""]})
    assert collect_sorted_rows(read_key_values(spark, root, ";")) == [
        ("", ""),
        (" 4", ""),
        ("3", "8;7"),
    ]


def test_read_tagged_unions_sources_by_column_name(spark, tmp_path):
    root = write_files(tmp_path, {"a": ["1 x", "short"], "b": ["y 2"], "c": ["3"]})
    sources = {
        "a": (f"{root}/a", SplitLayout([Field("id", 1), Field("name", 2)])),
        "b": (f"{root}/b", SplitLayout([Field("kind", 1), Field("id", 2)])),
        "c": (f"{root}/c", SplitLayout([Field("id", 1)])),
    }
    combined_df = read_tagged(spark, sources)
    assert combined_df.columns == ["source_tag", "id", "name", "kind"]
    assert collect_sorted_rows(combined_df) == [
        ("a", "1", "x", None),
        ("b", "2", None, "y"),
        ("c", "3", None, None),
    ]
