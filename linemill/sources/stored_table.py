"""A merge-on-read Parquet table with incremental, exactly-once writes.

Each change is written once as a new layer, so its cost depends on its own size, and is committed
by a small transaction log entry. Readers merge the layers. When enough newer layers together reach
the size of the preceding one, they are compacted with it, which keeps the layer count logarithmic
and write amplification low. Spark sizes each layer's files based on its data. Concurrent writers
are not supported.

=============================  ==========================================================
``<path>/layers/<n>/rows``     layer data; unreferenced layer numbers are reused
``<path>/layers/<n>/removed``  tombstones: keys whose rows in older layers are deleted
``<path>/log/<version>``       the active layers after each commit, oldest first
``<path>/applied``             an empty marker file per change ID before the latest commit
=============================  ==========================================================
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Sequence
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from linemill.operators.columns import union_all
from linemill.operators.joins import skew_aware_join
from linemill.runtime import filesystem
from linemill.runtime.scratch import Snapshot
from linemill.runtime.session import create_local_dataframe
from linemill.sources.tables import write_table

CombineFunction = Callable[[DataFrame], DataFrame]

_LAYERS_PER_COMPACTION = 4
_MAX_LISTED_PARTITIONS = 1000


class PartitionSpec(NamedTuple):
    """Defines how a layer's rows are partitioned into ``<name>=<value>`` directories."""

    name: str
    value: Column


class _Layer(NamedTuple):
    number: int
    bytes: int
    removes: bool


class _TableState(NamedTuple):
    version: int
    change_id: str | None
    layers: list[_Layer]


class StoredTable:
    """A table with the given ``schema`` that supports upserts and deletes by ``key``.

    ``combine`` reduces the rows of several merged changes to the table's contents. It must be
    associative: the result must be the same if some of the rows have already been combined.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        combine: CombineFunction | None = None,
        partition: PartitionSpec | None = None,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._fields = StructType.fromDDL(schema)
        self._key = list(key)
        self._combine = combine
        self._partition = partition

    @property
    def version(self) -> int:
        """The current table version, which increases with every commit."""
        return self._state().version

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Return the table's rows as a DataFrame that is valid until the next change.

        ``predicate`` is pushed down to each layer, so it must give the same result for all rows
        that are combined with each other. It may reference the partition column, as a string, for
        partition pruning.
        """
        return self._combined(self._state().layers, predicate)

    def merge(self, df: DataFrame, change_id: str | None = None) -> None:
        """Merge ``df`` into the table. Its rows must already be combined with each other.

        A ``change_id`` that has already been applied is skipped. Omit it if merging the same rows
        is idempotent.
        """
        if not self.is_applied(change_id):
            self._add(df, None, change_id)

    def is_applied(self, change_id: str | None) -> bool:
        """Return whether ``change_id`` is already applied, so that :meth:`merge` would skip it."""
        if not change_id:
            return False
        is_latest = self._state().change_id == change_id
        return is_latest or filesystem.exists(self._spark, self._marker(change_id))

    def upsert(self, df: DataFrame) -> None:
        """Insert the rows of ``df``, replacing all existing rows with the same key."""
        self._add(df, removed=lambda written_df: written_df)

    def delete(self, keys_df: DataFrame) -> None:
        """Delete all rows whose key is in ``keys_df``."""
        self._add(self._combined([]), removed=lambda _: keys_df)

    def append_unseen(self, df: DataFrame) -> None:
        """Append one row for each key not yet in the table, using null-safe key comparison.

        Retrying after a failure appends only the rows that are still missing.
        """
        df = df.select(*self._fields.names).dropDuplicates(self._key)
        if not self._state().layers:
            self.merge(df)
            return
        snapshot = Snapshot(df)
        existing_df = self.read(self._in_folders_of(snapshot.rows))
        join_key = struct(*self._key).alias("_key")
        self.merge(
            snapshot.rows.select("*", join_key).join(
                existing_df.select(join_key), "_key", "left_anti"
            )
        )
        snapshot.discard()

    def compact(self) -> str:
        """Compact the table into one layer and return its plain Parquet path for external tools."""
        if len(self._state().layers) != 1:
            self._compact_from(0)
        return f"{self._folder(self._state().layers[0].number)}/rows"

    def _in_folders_of(self, df: DataFrame) -> Column | None:
        """Return a filter on the partitions of ``df``, or ``None`` if there are too many."""
        if self._partition is None:
            return None
        partitions_df = df.select(self._partition.value.cast("string")).distinct()
        partition_values = [
            value for (value,) in partitions_df.take(_MAX_LISTED_PARTITIONS)
        ]
        can_prune = len(partition_values) < _MAX_LISTED_PARTITIONS and all(
            partition_values
        )
        return col(self._partition.name).isin(partition_values) if can_prune else None

    def _add(
        self,
        df: DataFrame,
        removed: CombineFunction | None,
        change_id: str | None = None,
    ) -> None:
        state = self._state()
        layers = [
            *state.layers,
            self._write(state, df, removed if state.layers else None),
        ]
        self._publish(state, layers, change_id)
        for start in range(len(layers) - _LAYERS_PER_COMPACTION + 1):
            if layers[start].bytes <= sum(layer.bytes for layer in layers[start + 1 :]):
                self._compact_from(start)
                return

    def _compact_from(self, start: int) -> None:
        state = self._state()
        older_layers = state.layers[:start]
        to_compact = state.layers[start:]
        tombstone_dfs = [
            self._removed_keys(layer)
            for layer in to_compact
            if layer.removes and older_layers
        ]
        removed = (lambda _: union_all(tombstone_dfs)) if tombstone_dfs else None
        self._publish(
            state,
            [*older_layers, self._write(state, self._combined(to_compact), removed)],
            None,
        )

    def _combined(
        self, layers: Sequence[_Layer], predicate: Column | None = None
    ) -> DataFrame:
        if not layers:
            return create_local_dataframe(self._spark, [], self._schema)
        df = self._scan(layers[0], predicate)
        for layer in layers[1:]:
            if layer.removes:
                df = skew_aware_join(
                    df, self._removed_keys(layer), self._key, "left_anti"
                )
            df = df.unionByName(self._scan(layer, predicate))
        if self._combine and len(layers) > 1:
            df = self._combine(df)
        return df.select(*self._fields.names)

    def _scan(self, layer: _Layer, predicate: Column | None) -> DataFrame:
        schema = self._schema + (
            f", {self._partition.name} string" if self._partition else ""
        )
        df = self._spark.read.schema(schema).parquet(
            f"{self._folder(layer.number)}/rows"
        )
        return (df if predicate is None else df.filter(predicate)).select(
            *self._fields.names
        )

    def _removed_keys(self, layer: _Layer) -> DataFrame:
        schema = StructType([self._fields[name] for name in self._key])
        return self._spark.read.schema(schema).parquet(
            f"{self._folder(layer.number)}/removed"
        )

    def _write(
        self, state: _TableState, df: DataFrame, removed: CombineFunction | None
    ) -> _Layer:
        """Write an uncommitted layer. ``removed`` maps the written rows to its tombstone keys."""
        layer_number = min(
            set(range(len(state.layers) + 1)) - {layer.number for layer in state.layers}
        )
        layer_dir = self._folder(layer_number)
        partition_cols = {}
        if self._partition:
            partition_cols[self._partition.name] = self._partition.value.cast("string")
        output_df = df.select(*self._fields.names).withColumns(partition_cols)
        written_df = write_table(
            output_df,
            f"{layer_dir}/rows",
            partition_by=list(partition_cols),
            sort_by=self._fields.names[:1],
        )
        if removed:
            write_table(
                removed(written_df).select(*self._key).distinct(),
                f"{layer_dir}/removed",
            )
        size_bytes = filesystem.size(
            self._spark, layer_dir if removed else f"{layer_dir}/rows"
        )
        return _Layer(layer_number, size_bytes, removed is not None)

    def _publish(
        self, state: _TableState, layers: Sequence[_Layer], change_id: str | None
    ) -> None:
        if state.change_id:
            self._mark_applied(state.change_id)
        entry = json.dumps(
            {"change_id": change_id, "layers": [layer._asdict() for layer in layers]}
        )
        filesystem.write_note(self._spark, self._log_entry(state.version + 1), entry)

    def _state(self) -> _TableState:
        """Load the latest state. Versions are contiguous, so an exponential search can find it."""

        def is_uncommitted(version: int) -> bool:
            return not filesystem.exists(self._spark, self._log_entry(version))

        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        version = bisect_left(range(1, upper_bound), True, key=is_uncommitted)
        if not version:
            return _TableState(0, None, [])
        entry = json.loads(
            filesystem.read_metadata_file(self._spark, self._log_entry(version))
        )
        return _TableState(
            version, entry["change_id"], [_Layer(**layer) for layer in entry["layers"]]
        )

    def _mark_applied(self, change_id: str) -> None:
        if not filesystem.exists(self._spark, self._marker(change_id)):
            filesystem.write_note(self._spark, self._marker(change_id))

    def _folder(self, layer_number: int) -> str:
        return f"{self._path}/layers/{layer_number}"

    def _log_entry(self, version: int) -> str:
        return f"{self._path}/log/{version}"

    def _marker(self, change_id: str) -> str:
        return f"{self._path}/applied/{quote(change_id, safe='')}.done"
