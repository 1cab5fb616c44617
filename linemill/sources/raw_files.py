"""List, read and write binary files, preserving their file names.

Spark's file sources skip names that start with ``_`` or a dot, can only read a binary file as a
single value, and generate their own output file names. Tasks in this module use Arrow's file
systems instead, which support shared local directories, HDFS, S3 and GCS.
"""

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import left, substring_index

from linemill.runtime import filesystem, settings
from linemill.runtime.scratch import materialize
from linemill.runtime.session import create_local_dataframe

CHECKSUM_SCHEMA = "file_name string, byte_length bigint, content_sha256 string"

_BUFFER_BYTES = 8 * 2**20
_LISTING_BATCH_SIZE = 10_000
_ENTRY_SCHEMA = "path string, uri string, file_bytes bigint"


def find_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Recursively list a glob as ``(folder, file_name, uri, file_bytes)`` without opening files."""
    roots_df = create_local_dataframe(
        spark, filesystem.expand_glob(spark, pattern), "path string, uri string"
    )
    children_df = roots_df.mapInArrow(partial(_expand_folders, False), _ENTRY_SCHEMA)
    repartitioned_df = children_df.repartition(
        settings.get_shuffle_partitions(spark), "path"
    )
    name = substring_index("path", "/", -1)
    folder = left("path", F.length("path") - F.length(name) - 1)
    files_df = repartitioned_df.mapInArrow(
        partial(_expand_folders, True), _ENTRY_SCHEMA
    ).dropna(subset="file_bytes")
    return files_df.select(
        folder.alias("folder"), name.alias("file_name"), "uri", "file_bytes"
    )


def read_ranges(ranges_df: DataFrame) -> DataFrame:
    """Add a ``content`` column with ``length`` bytes read at ``offset`` from each row's ``uri``."""
    return ranges_df.mapInArrow(
        _read_range_batches, f"{ranges_df.schema.toDDL()}, content binary"
    )


def write_files(chunks_df: DataFrame, output_dir: str, order_by: str) -> DataFrame:
    """Overwrite ``output_dir`` with one file per ``file_name``, concatenating ``content`` in order.

    Returns checksums (``CHECKSUM_SCHEMA``) computed by reading the files back. A single writer
    streams each file's chunks to a temporary file, which is renamed only once it is complete.
    """
    spark = chunks_df.sparkSession
    empty_writer = create_local_dataframe(
        spark, [], "line string, folder string"
    ).write.partitionBy("folder")
    empty_writer.mode("overwrite").option("partitionOverwriteMode", "static").text(
        output_dir
    )
    write_partition = partial(_write, filesystem.arrow_uri(spark, output_dir))
    return materialize(
        _sort_chunks_by_file(chunks_df, order_by).mapInArrow(
            write_partition, CHECKSUM_SCHEMA
        )
    )


def compute_checksums(chunks_df: DataFrame, order_by: str) -> DataFrame:
    """Compute the checksums that :func:`write_files` would return, without writing any files.

    SHA-256 cannot be parallelized, so each file is hashed by a single task.
    """

    def hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _compute_file_checksum(name, chunks)
            for name, chunks in _group_by_file(batches)
        )

    return _sort_chunks_by_file(chunks_df, order_by).mapInArrow(
        hash_files, CHECKSUM_SCHEMA
    )


def _sort_chunks_by_file(chunks_df: DataFrame, order_by: str) -> DataFrame:
    sorted_df = chunks_df.repartition("file_name").sortWithinPartitions(
        "file_name", order_by
    )
    return sorted_df.select("file_name", "content")


def _group_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, Iterator[bytes]]]:
    for name, rows in groupby(_rows(batches), itemgetter("file_name")):
        yield name, map(itemgetter("content"), rows)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _expand_folders(
    recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each directory with its entries. Only entries known to be files have a size."""
    entries = (
        child for entry in _rows(batches) for child in _list_entries(entry, recursive)
    )
    schema = pa.schema(
        {"path": pa.string(), "uri": pa.string(), "file_bytes": pa.int64()}
    )
    for rows in batched(entries, _LISTING_BATCH_SIZE):
        yield pa.RecordBatch.from_pylist(rows, schema)


def _list_entries(entry: dict, recursive: bool) -> Iterator[dict]:
    if entry.get("file_bytes") is not None:
        yield entry
        return
    arrow_fs, path = fs.FileSystem.from_uri(entry["uri"])
    file_infos = [arrow_fs.get_file_info(path)]
    if not file_infos[0].is_file:
        file_infos = arrow_fs.get_file_info(fs.FileSelector(path, recursive=recursive))
    for info in file_infos:
        suffix = info.path.removeprefix(path)
        location = {"path": entry["path"] + suffix, "uri": entry["uri"] + quote(suffix)}
        yield location | {"file_bytes": info.size}


def _read_range_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunks, buffered_bytes = [], 0
        for count, chunk in enumerate(_read_range_contents(batch), start=1):
            chunks.append(chunk)
            buffered_bytes += len(chunk)
            if buffered_bytes >= _BUFFER_BYTES or count == len(batch):
                rows = batch[count - len(chunks) : count]
                yield rows.append_column("content", pa.array(chunks, pa.binary()))
                chunks, buffered_bytes = [], 0


def _read_range_contents(ranges: pa.RecordBatch) -> Iterator[bytes]:
    for uri, rows in groupby(ranges.to_pylist(), itemgetter("uri")):
        arrow_fs, path = fs.FileSystem.from_uri(uri)
        with arrow_fs.open_input_file(path) as file:
            yield from (file.read_at(row["length"], row["offset"]) for row in rows)


def _write(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    arrow_fs, output_dir = fs.FileSystem.from_uri(folder_uri)
    for name, chunks in _group_by_file(batches):
        if name in ("", ".", "..") or "/" in name:
            raise ValueError(f"{name!r} cannot be the name of a file")
        temp_path = f"{output_dir}/.draft-{uuid.uuid4().hex}"
        path = f"{output_dir}/{name}"
        with arrow_fs.open_output_stream(temp_path, None, _BUFFER_BYTES) as file:
            file.writelines(chunks)
        arrow_fs.move(temp_path, path)
        with arrow_fs.open_input_stream(path, compression=None) as file:
            yield _compute_file_checksum(
                name, iter(partial(file.read, _BUFFER_BYTES), b"")
            )


def _compute_file_checksum(name: str, chunks: Iterable[bytes]) -> pa.RecordBatch:
    digest, length = hashlib.sha256(), 0
    for chunk in chunks:
        digest.update(chunk)
        length += len(chunk)
    row = {
        "file_name": name,
        "byte_length": length,
        "content_sha256": digest.hexdigest(),
    }
    return pa.RecordBatch.from_pylist([row])
