"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Identical texts are deduplicated first. The distinct texts are assigned to cells, and within each
cell a count-vector R-tree generates candidate pairs that are then verified. Cells too large for
one tree are searched in chunks. Cross-chunk comparisons are needed only for texts outside the
cell's largest component, so a large cluster of near-duplicates takes linear work.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from linemill.llm.batches import (
    lengths_to_offsets,
    run_starts,
    slice_batches,
    rebatch_by_group,
)
from linemill.llm.corpus import (
    read_corpus,
    releasing_shuffles,
    row_key,
    filter_and_deduplicate,
    text_or_empty,
)
from linemill.llm.count_tree import CountVectorTree
from linemill.llm.shingle_cells import assign_cells
from linemill.llm.shingles import shingle_sets
from linemill.operators.graph.components import connected_components
from linemill.operators.graph.contraction import relabel
from linemill.operators.joins import skew_aware_join
from linemill.runtime import settings
from linemill.runtime.scratch import Snapshot, materialize

_CHUNK_SHINGLES = 500_000
_BLOCK_BYTES = 2**21
_BRIDGE_INTERVAL = 8


class JaccardJoin:
    """Match documents whose ``width``-word shingle sets have Jaccard similarity >= ``percent``.

    Texts are compared in full after ASCII lowercasing. A text shorter than ``width`` words forms
    a single shingle. Null or blank texts have no shingles and never match. Rows with duplicate
    ids are each matched on their own text; null ids participate but never identify a component.
    Empty input returns no rows. ``chunk_texts`` sets the number of texts per tree and does not
    affect the result.
    """

    def __init__(
        self, docs: DataFrame, width: int = 5, percent: int = 75, chunk_texts: int = 200
    ):
        if width < 1 or not 0 < percent <= 100:
            raise ValueError("width must be positive, and percent from 1 to 100")
        self._spark, self._docs = docs.sparkSession, docs
        self._width = width
        self._percent = percent
        self._chunk_texts = chunk_texts
        with releasing_shuffles(self._spark):
            snapshot = Snapshot(self._distinct_texts(), shingles=F.sum("size"))
            self._texts = snapshot.rows
            assigned = assign_cells(
                self._texts, snapshot.metrics["shingles"] or 0, width, percent
            )
            members = self._linkable(Snapshot(assigned)).withColumn(
                "label", col("text_id")
            )
            cells = Snapshot(
                members.groupBy("cell")
                .agg(self._chunks(), count("*").alias("members"))
                .filter("members > 1")
                .drop("members"),
                most_chunks=F.max("chunks"),
            )
            self._members = skew_aware_join(members, cells, ["cell"])
            member_ids = self._members.select("text_id")
            member_texts = skew_aware_join(
                self._texts, member_ids, ["text_id"], "left_semi"
            )
            self._member_texts = Snapshot(member_texts.select("text_id", "text")).rows
        self._has_split_cells = (cells.metrics["most_chunks"] or 0) > 1

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

        ``component_id`` is the smallest document id in the row's connected component.
        """
        rows = self._classified_rows()
        return rows.selectExpr("key.id AS doc_id", "size AS n_shingles", "component_id")

    def representatives(self) -> DataFrame:
        """Return one row per component, the one with the smallest id, with all its columns."""
        singleton_key = when(col("size") == 0, col("key"))
        rows = materialize(
            self._classified_rows().select("key", "size", "label", "component_id")
        )
        selected = (
            rows.filter("key.id <=> component_id")
            .groupBy("label", singleton_key)
            .agg(F.min("key").alias("key"))
        )
        return filter_and_deduplicate(
            self._docs, rows.select("key"), selected.select("key"), row_key()
        )

    def pairs(self) -> DataFrame:
        """Return ``left_id``, ``right_id`` and ``similarity`` for all matching distinct texts.

        Each text is identified by its smallest id, as in :meth:`copies`. Unlike
        :meth:`components`, the output is quadratic in the size of a near-duplicate cluster.
        """
        tiles = _assign_chunk_tiles(self._members.filter("chunks = 1"))
        if self._has_split_cells:
            chunked = self._members.filter("chunks > 1")
            tiles = tiles.unionByName(
                self._grid_tiles(chunked.filter(self._is_core()), chunked)
            )
        edges = Snapshot(self._search(tiles, every_link=True)).rows
        id_lookup = Snapshot(self._texts.select("text_id", "first_id"))
        for endpoint in ("src", "dst"):
            doc_ids = id_lookup.rows.toDF(endpoint, f"{endpoint}_id")
            edges = skew_aware_join(
                edges, doc_ids, [endpoint], "left", right_bytes=id_lookup.bytes
            )
        return edges.selectExpr(
            "least(src_id, dst_id) AS left_id",
            "greatest(src_id, dst_id) AS right_id",
            "similarity",
        )

    def copies(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``first_id``, the smallest id with identical text."""
        rows = self._rows_with(Snapshot(self._texts.select("digest", "first_id")))
        return rows.selectExpr("key.id AS doc_id", "first_id")

    def _distinct_texts(self) -> DataFrame:
        first_id = F.min(col("doc_id").cast("bigint")).alias("first_id")
        distinct = self._docs.groupBy(text_or_empty().alias("text")).agg(first_id)
        schema = "text string, first_id bigint, size bigint"
        return distinct.mapInArrow(
            partial(_with_shingle_counts, self._width), schema
        ).withColumns(
            {"text_id": monotonically_increasing_id(), "digest": _text_digest()}
        )

    def _is_core(self) -> Column:
        """Check if a member's overlap bound lets it be the smaller text of a match in its cell."""
        return (100 + self._percent) * col("reach") >= 2 * self._percent * col("size")

    def _linkable(self, members: Snapshot) -> DataFrame:
        """Keep members whose overlap bound allows a match with their cell's smallest core member.

        That match requires the least overlap. Pruning the rest, such as heavily edited copies,
        avoids needlessly comparing them against the whole cell.
        """
        cores = members.rows.filter(self._is_core())
        min_sizes = Snapshot(
            cores.groupBy("cell").agg(F.min("size").alias("least_size"))
        )
        threshold = self._percent * (col("size") + col("least_size"))
        with_min_size = skew_aware_join(members.rows, min_sizes, ["cell"], "left")
        candidates = with_min_size.filter(
            (100 + self._percent) * col("reach") >= threshold
        )
        return materialize(candidates.drop("least_size"))

    def _chunks(self) -> Column:
        """Return an aggregate expression for the number of chunks a group of members needs."""
        num_chunks = greatest(
            count("*") / self._chunk_texts, F.sum("size") / _CHUNK_SHINGLES
        )
        return least(ceil(num_chunks), count("*")).alias("chunks")

    def _rows_with(self, digest_lookup: Snapshot) -> DataFrame:
        rows = self._docs.select(row_key().alias("key"), _text_digest().alias("digest"))
        return skew_aware_join(rows, digest_lookup, ["digest"], "left")

    def _classified_rows(self) -> DataFrame:
        with releasing_shuffles(self._spark):
            texts = self._texts.selectExpr(
                "digest", "size", "first_id", "text_id AS label"
            )
            labelled = Snapshot(relabel(texts, self._labels(), "label")).rows
            min_ids = Snapshot(
                labelled.groupBy("label").agg(F.min("first_id").alias("name"))
            )
            components = Snapshot(
                skew_aware_join(labelled.drop("first_id"), min_ids, ["label"], "left")
            )
        component_id = expr("if(size > 0, name, key.id)")
        return self._rows_with(components).withColumn("component_id", component_id)

    def _labels(self) -> Snapshot:
        """Return the ``(vertex, label)`` component assignment of each text that has a match."""
        labels = _label_components(
            Snapshot(self._search(_assign_chunk_tiles(self._members))).rows
        )
        if not self._has_split_cells:
            return labels
        chunked = Snapshot(
            relabel(self._members.filter("chunks > 1"), labels, "label")
        ).rows
        counts = chunked.groupBy("cell", "label").count()
        largest = counts.groupBy("cell").agg(
            F.max(struct("count", "label")).label.alias("label")
        )
        remaining = Snapshot(
            skew_aware_join(chunked, Snapshot(largest), ["cell", "label"], "left_anti")
        )
        if not remaining.count:
            return labels
        is_core = self._is_core()
        core_tiles = self._grid_tiles(remaining.rows.filter(is_core), chunked)
        non_core_tiles = self._grid_tiles(
            remaining.rows.filter(~is_core), chunked.filter(is_core), grid=1
        )
        new_edges = Snapshot(self._search(core_tiles.union(non_core_tiles)))
        if not new_edges.count:
            return labels
        return _label_components(new_edges.rows.select("src", "dst").union(labels.rows))

    def _grid_tiles(
        self, probes: DataFrame, members: DataFrame, grid: int = 0
    ) -> DataFrame:
        """Build a tile for each pair of a ``probes`` chunk and a ``members`` chunk in a cell."""
        bands = probes.groupBy("cell").agg(self._chunks().alias("bands"))
        shapes = Snapshot(
            bands.join(members.groupBy("cell").agg(self._chunks()), "cell")
        )
        probe_side = skew_aware_join(
            probes.drop("chunks"), shapes, ["cell"]
        ).withColumns(
            {
                "band": _lot("bands"),
                "chunk": _explode_range("chunks"),
                "probe": lit(True),
            }
        )
        member_side = skew_aware_join(
            members.drop("chunks"), shapes, ["cell"]
        ).withColumns(
            {
                "band": _explode_range("bands"),
                "chunk": _lot("chunks"),
                "probe": lit(False),
            }
        )
        return _assign_tiles(
            probe_side.unionByName(member_side), lit(grid), "cell", "band", "chunk"
        )

    def _search(self, tiles: DataFrame, every_link: bool = False) -> DataFrame:
        search = partial(_search_tiles, self._width, self._percent, every_link)
        return (
            skew_aware_join(self._member_texts, tiles, ["text_id"])
            .repartitionByRange(settings.get_shuffle_partitions(self._spark), "tile")
            .sortWithinPartitions("tile", "text_id")
            .mapInArrow(search, "src bigint, dst bigint, similarity double")
            .distinct()
        )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document in the corpus to its near-duplicate component."""
    return JaccardJoin(read_corpus(spark, data_dir)).components()


def _text_digest() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _lot(count_col: str, draw: int = 0) -> Column:
    return pmod(xxhash64(lit(draw), "cell", "text_id"), count_col)


def _explode_range(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))


def _assign_tiles(members: DataFrame, *key_cols: Column | str) -> DataFrame:
    return members.select(
        xxhash64(*key_cols).alias("tile"), "text_id", "reach", "label", "probe"
    )


def _assign_chunk_tiles(members: DataFrame) -> DataFrame:
    """Assign each member to a chunk of its cell, replicating some to a second to connect chunks."""
    is_bridge = xxhash64("cell", "text_id") % _BRIDGE_INTERVAL == 0
    second_chunk = when(is_bridge, _lot("chunks", draw=1)).otherwise(_lot("chunks"))
    chunk = explode(array_distinct(array(_lot("chunks"), second_chunk)))
    return _assign_tiles(
        members.withColumns({"chunk": chunk, "probe": lit(True)}), "cell", "chunk"
    )


def _label_components(edges: DataFrame) -> Snapshot:
    components = connected_components(edges.select("src", "dst"))
    return Snapshot(components.selectExpr("vertex", "component AS label"))


def _with_shingle_counts(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", _BLOCK_BYTES):
        yield batch.append_column(
            "size", pa.array(shingle_sets(batch["text"], width)[1])
        )


def _search_tiles(
    width: int, percent: int, every_link: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "tile", "text", _BLOCK_BYTES):
        shingles, sizes = shingle_sets(batch["text"], width)
        offsets, edges = lengths_to_offsets(sizes), []
        tile_ids, ids, max_overlaps, labels, is_probe = (
            np.array(batch[name])
            for name in ("tile", "text_id", "reach", "label", "probe")
        )
        for start, stop in pairwise([*run_starts(tile_ids), len(batch)]):
            tile = slice(start, stop)
            tokens = shingles[offsets[start] : offsets[stop]]
            tree = CountVectorTree(tokens, sizes[tile], max_overlaps[tile], percent)
            edges += _find_similar_pairs(
                tree, ids[tile], labels[tile], is_probe[tile], every_link
            )
        if edges:
            columns = map(np.concatenate, zip(*edges, strict=True))
            yield pa.record_batch(list(columns), ["src", "dst", "similarity"])


def _find_similar_pairs(
    tree: CountVectorTree,
    ids: np.ndarray,
    labels: np.ndarray,
    is_probe: np.ndarray,
    every_link: bool,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each probe's matches, skipping members that ``labels`` shows are already connected."""
    unvisited = np.ones(len(ids), bool)
    for probe in np.flatnonzero(is_probe):
        unvisited[probe] = False
        candidate_mask = unvisited & (labels != labels[probe])
        if candidate_mask.any():
            matches, similarities = tree.partners(probe, candidate_mask)
            endpoints = ids[matches], ids[probe]
            yield np.minimum(*endpoints), np.maximum(*endpoints), similarities
            if len(matches) and not every_link:
                labels[np.isin(labels, labels[matches])] = labels[probe]
