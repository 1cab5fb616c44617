"""Tests for path overlap detection and metadata files."""

import pytest

from linemill.runtime import filesystem


@pytest.mark.parametrize(
    ("source", "folder", "expected"),
    [
        ("/data/in", "/data/in/", True),
        ("/data/in/a.txt", "/data", True),
        ("/data/in", "file:/data/other/../in/out", True),
        ("/data/*/a.txt", "/data/out", True),
        ("/data/{in,out}/a.txt", "/data/out", True),
        ("/data/in", "/", True),
        ("/data/in", "/data/input", False),
        ("/data/*.txt", "/data/out", False),
        ("/data/[^o]*", "/data/out", False),
    ],
)
def test_detects_overlapping_input_and_output_paths(spark, source, folder, expected):
    assert filesystem.overlaps(spark, source, folder) is expected


def test_metadata_file_round_trips(spark, tmp_path):
    path = f"{tmp_path}/deep/note"
    assert filesystem.read_metadata_file(spark, path) is None
    filesystem.write_note(spark, path, "été")
    assert filesystem.read_metadata_file(spark, path) == "été"
