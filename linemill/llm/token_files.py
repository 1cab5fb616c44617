"""Store a tokenized corpus in binary files that support random access to individual tokens.

Each task writes one file for its range of document ids. A file is a sequence of sections, each
holding a few million tokens in the following layout::

    8 bytes "LMTOKEN1", uint64 number of documents
    per-document arrays of int64 doc_id, uint64 token end offset, and uint8 "id is null" flag
    the token ids as directly addressable codes

The Parquet table ``index`` lists the sections in order. It is written last and references only
files from successful tasks, so orphaned files from a lost executor are never read.
"""

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    explode,
    expr,
    octet_length,
    spark_partition_id,
)

from linemill.llm.addressable_codes import AddressableCodes, AlignedBufferReader, encode
from linemill.llm.batches import binary_array, run_starts, slice_batches
from linemill.llm.byte_level import build_byte_level_encoder, is_plain_byte_level
from linemill.llm.corpus import (
    read_corpus,
    releasing_shuffles,
    tokenizer_file,
    text_or_empty,
)
from linemill.llm.wordwise import encode_whole, load_tokenizer, cache_per_worker
from linemill.operators.joins import skew_aware_join
from linemill.operators.ordering import prefix_scan
from linemill.runtime import filesystem, settings
from linemill.runtime.scratch import materialize, scratch_path

_MAGIC = b"LMTOKEN1"
_SECTION_TEXT_BYTES = 4 * 2**20
_LOOKUP_RANGE_SIZE = 2**20
_SECTION_SCHEMA = "part int, file string, offset bigint, bytes bigint, documents bigint, tokens bigint"


@dataclass(frozen=True)
class TokenFiles:
    """Token files in ``folder``, which must be accessible to all executors via ``pyarrow.fs``."""

    spark: SparkSession
    folder: str

    def write(self, docs: DataFrame, tokenizer_path: str, end_id: int = 0) -> None:
        """Tokenize each text in full, append ``end_id``, and write in ascending ``doc_id`` order.

        A null or empty text yields only ``end_id``. Null ids sort first, and rows with duplicate
        ids are all written, shortest text first. Empty input produces an empty index. The
        folder must not already contain token files.
        """
        if filesystem.exists(self.spark, self._index_path):
            raise FileExistsError(f"{self.folder} already holds token files")
        definition = Path(tokenizer_path).read_text(encoding="utf-8")
        sort_keys = ["doc_id", octet_length("text")]
        sorted_docs = (
            docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
            .withColumn("origin", spark_partition_id())
            .repartitionByRange(self._tasks, *sort_keys, "origin")
            .drop("origin")
            .sortWithinPartitions(*sort_keys, "text")
        )
        encoder = cache_per_worker(self.spark, partial(_build_encoder, definition))
        write_partition = partial(_write_part, self._uri, encoder, end_id)
        with releasing_shuffles(self.spark):
            sections = materialize(
                sorted_docs.mapInArrow(write_partition, _SECTION_SCHEMA)
            )
        with_offsets = prefix_scan(sections, ["part", "offset"], sums=["tokens"])
        index = with_offsets.select(
            *sections.columns, col("tokens_before").alias("start")
        )
        index.write.parquet(self._index_path)

    def index(self) -> DataFrame:
        """Return one row per section, with its global token offset in ``start``."""
        return self.spark.read.schema(f"{_SECTION_SCHEMA}, start bigint").parquet(
            self._index_path
        )

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers)."""
        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        sections = self.index().repartition(self._tasks)
        return sections.mapInArrow(partial(_read_documents, self._uri), schema)

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return ``(position, token)`` for each ``position`` within the global token stream."""
        position = col("position")
        start = col("start")
        range_ids = expr(
            f"sequence(start div {_LOOKUP_RANGE_SIZE}, (start + tokens - 1) div {_LOOKUP_RANGE_SIZE})"
        )
        sections = self.index().withColumn("stretch", explode(range_ids))
        lookups = positions.select(position.cast("bigint")).withColumn(
            "stretch", expr(f"position div {_LOOKUP_RANGE_SIZE}")
        )
        return (
            skew_aware_join(lookups, sections, ["stretch"])
            .filter(position.between(start, start + col("tokens") - 1))
            .sortWithinPartitions(position)
            .mapInArrow(
                partial(_read_tokens, self._uri), "position bigint, token bigint"
            )
        )

    @property
    def _index_path(self) -> str:
        return f"{self.folder}/index"

    @property
    def _tasks(self) -> int:
        return settings.get_shuffle_partitions(self.spark)

    @property
    def _uri(self) -> str:
        return filesystem.arrow_uri(self.spark, self.folder)


def stored_token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back, and return a checksum per document."""
    files = TokenFiles(spark, scratch_path(spark, "tokens"))
    files.write(read_corpus(spark, data_dir), tokenizer_file("byte_bpe_50k.json"))
    checksum = crc32("ids").alias("ids_crc32")
    return files.documents().select("doc_id", "start", "n_tokens", checksum)


class Section:
    """A token file section, located by its index entry. Local files are memory-mapped."""

    def __init__(self, folder_uri: str, entry: dict):
        arrow_fs, folder = fs.FileSystem.from_uri(folder_uri)
        if isinstance(arrow_fs, fs.LocalFileSystem):
            arrow_fs = fs.LocalFileSystem(use_mmap=True)
        with arrow_fs.open_input_file(f"{folder}/{entry['file']}") as file:
            file.seek(entry["offset"])
            reader = AlignedBufferReader(file.read_buffer(entry["bytes"]))
        if reader.take("u1", len(_MAGIC)).tobytes() != _MAGIC:
            raise ValueError(
                f"{entry['file']} has no section at byte {entry['offset']}"
            )
        num_docs = int(reader.take("<u8", 1)[0])
        doc_ids = reader.take("<i8", num_docs)
        self.offsets = np.append(0, reader.take("<i8", num_docs))
        self.doc_ids = pa.array(doc_ids, mask=reader.take("?", num_docs))
        self.tokens = AddressableCodes(reader.rest)


def _write_part(
    folder_uri: str, encoder: Callable, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = slice_batches(batches, "text", _SECTION_TEXT_BYTES)
    first_chunk = next(chunks, None)
    if first_chunk is None:
        return
    task, tokenize = TaskContext.get(), encoder()
    arrow_fs, folder = fs.FileSystem.from_uri(folder_uri)
    arrow_fs.create_dir(folder)
    filename = f"tokens-{task.partitionId():07d}-{uuid.uuid4().hex}.dac"
    entries = []
    with arrow_fs.open_output_stream(f"{folder}/{filename}") as file:
        for chunk in chain([first_chunk], chunks):
            token_lists = tokenize(chunk["text"])
            lengths = token_lists.value_lengths().to_numpy()
            tokens = np.insert(
                token_lists.flatten().to_numpy(), np.cumsum(lengths), end_id
            )
            offset = file.tell()
            size = file.write(_serialize_section(chunk["doc_id"], lengths + 1, tokens))
            entries.append((offset, size, len(chunk), len(tokens)))
    partition_ids = pa.array([task.partitionId()] * len(entries), pa.int32())
    columns = [
        partition_ids,
        [filename] * len(entries),
        *map(list, zip(*entries, strict=True)),
    ]
    yield pa.record_batch(
        columns, ["part", "file", "offset", "bytes", "documents", "tokens"]
    )


def _build_encoder(definition: str) -> Callable[[pa.Array], pa.ListArray]:
    tokenizer = load_tokenizer(definition, TaskContext.get().cpus())
    if is_plain_byte_level(tokenizer):
        return build_byte_level_encoder(tokenizer)
    return partial(encode_whole, tokenizer)


def _serialize_section(
    doc_ids: pa.Array, lengths: np.ndarray, tokens: np.ndarray
) -> bytes:
    header = np.concatenate(
        [[len(doc_ids)], doc_ids.fill_null(0).to_numpy(), np.cumsum(lengths)]
    )
    null_mask = doc_ids.is_null().to_numpy(zero_copy_only=False).tobytes() + bytes(
        -len(doc_ids) % 8
    )
    return _MAGIC + header.astype("<i8").tobytes() + null_mask + encode(tokens)


def _read_documents(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        section = Section(folder_uri, entry)
        yield pa.record_batch(
            {
                "doc_id": section.doc_ids,
                "start": entry["start"] + section.offsets[:-1],
                "n_tokens": np.diff(section.offsets),
                "ids": binary_array(section.tokens.to_numpy(), section.offsets),
            }
        )


def _read_tokens(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in pairwise(
            [*run_starts(batch["start"].to_numpy()), len(batch)]
        ):
            entry = batch[start : start + 1].to_pylist()[0]
            positions = batch["position"][start:stop].to_numpy()
            tokens = Section(folder_uri, entry).tokens.take(positions - entry["start"])
            yield pa.record_batch(
                {"position": positions, "token": tokens.astype(np.int64)}
            )
