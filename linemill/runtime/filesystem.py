"""Hadoop file system helpers for operations that the DataFrame API does not provide."""

import re
from fnmatch import fnmatchcase
from urllib.parse import quote

from pyspark.sql import SparkSession

_GLOB_CHARACTERS = re.compile(r"[*?[{\\]")
_GLOB_BRACE_PATTERN = re.compile(r"\{([^{}]*)\}")


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_missing(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` does not exist. Always false for a glob, which may match later."""
    return not _GLOB_CHARACTERS.search(path) and not exists(spark, path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file rather than a directory or glob."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        filesystem.exists(hadoop_path)
        and filesystem.getFileStatus(hadoop_path).isFile()
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under ``path``."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def arrow_uri(spark: SparkSession, path: str) -> str:
    """Return a URI for ``path`` that Arrow file systems can resolve from any executor."""
    return _as_uri(_qualify_path(spark, path))


def expand_glob(spark: SparkSession, pattern: str) -> list[tuple[str, str]]:
    """Return the full path and :func:`arrow_uri` of each file or directory matching a glob."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, pattern)
    paths = [
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or []
    ]
    return [(path, _as_uri(path)) for path in paths]


def read_metadata_file(spark: SparkSession, path: str) -> str | None:
    """Return the text of a small metadata file, or ``None`` if it is missing."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return None
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_note(spark: SparkSession, path: str, text: str = "") -> None:
    """Atomically create a small metadata file by writing and renaming a temporary file."""
    filesystem, target_path = resolve_hadoop_path(spark, path)
    temp_path = target_path.suffix(".draft")
    stream = filesystem.create(temp_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if not filesystem.rename(temp_path, target_path):
        raise OSError(f"could not create {path}")


def overlaps(spark: SparkSession, source: str, folder: str) -> bool:
    """Return whether ``folder`` equals, contains or is under a path matching the glob ``source``."""
    folder_parts = _qualify_path(spark, folder).split("/")
    return any(
        all(map(fnmatchcase, folder_parts, _qualify_path(spark, pattern).split("/")))
        for pattern in _expand_braces(source.replace("[^", "[!"))
    )


def _qualify_path(spark: SparkSession, path: str) -> str:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString().rstrip("/")


def _as_uri(qualified_path: str) -> str:
    return re.sub(r"\As3a:", "s3:", quote(qualified_path, safe="/:@"))


def _expand_braces(pattern: str) -> list[str]:
    """Expand glob braces, e.g. ``a{b,c}`` into ``ab`` and ``ac``."""
    match = _GLOB_BRACE_PATTERN.search(pattern)
    if match is None:
        return [pattern]
    prefix = pattern[: match.start()]
    suffix = pattern[match.end() :]
    return [
        expanded
        for choice in match[1].split(",")
        for expanded in _expand_braces(prefix + choice + suffix)
    ]
