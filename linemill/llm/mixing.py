"""Mix sources to target weights using capped water-filling.

Each source's target is its weighted share of the budget, capped at ``max_epochs`` times its size.
The excess from capped sources is redistributed by weight until no target exceeds its cap. Each
source is then repeated for as many full epochs as fit, and a seeded sample fills the remainder.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    floor,
    get,
    least,
    lit,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
)

from linemill.llm.corpus import (
    WORD_PATTERN,
    read_corpus,
    row_key,
    replicate_rows,
    text_or_empty,
)
from linemill.operators.joins import skew_aware_join
from linemill.operators.ordering import prefix_scan
from linemill.runtime.scratch import Snapshot, materialize
from linemill.runtime.session import create_local_dataframe

# Adds a non-negative ``weight`` column to a DataFrame of distinct ``(source, source_size)`` rows.
Weighting = Callable[[DataFrame], DataFrame]


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name, using ``default`` for unlisted sources."""
    if min([default, *weights.values()]) < 0:
        raise ValueError("weights must not be negative")

    def add_weights(sources: DataFrame) -> DataFrame:
        rows = [(name, float(weight)) for name, weight in weights.items()]
        lookup = create_local_dataframe(
            sources.sparkSession, rows, "name string, weight double"
        )
        joined = sources.join(lookup, col("source").eqNullSafe(col("name")), "left")
        return joined.drop("name").fillna(default, "weight")

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to sources sorted in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        with_counter = sources.withColumn("sources", lit(1))
        ranked = prefix_scan(with_counter, [asc_nulls_last("source")], sums=["sources"])
        weight_index = (col("sources_before") % len(weights)).cast("int")
        weight = get(lit([float(weight) for weight in weights]), weight_index)
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weights


@dataclass(frozen=True)
class Mix:
    """A weighted source mix with a budget of ``budget_share`` times the corpus word count.

    Each source is capped at ``max_epochs`` epochs, and null is treated as a separate source.
    Document size is measured in words; documents with no words are never sampled. Duplicate rows
    are counted individually, and empty input returns no rows. If the budget exceeds the combined
    caps, every source with a positive weight is sampled up to its cap.
    """

    weighting: Weighting
    max_epochs: int = 3
    budget_share: float = 1.0
    seed: int = 0

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return the sampling plan for each row.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``copies``.
        Each source's sampled word count is within half a document of its ``target``.
        """
        return self._planned(docs).select(
            col("key.id").alias("doc_id"),
            "size",
            "source_size",
            "target",
            (col("copies") * col("size")).alias("taken"),
            "copies",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, replicating rows as planned and preserving all columns."""
        copy_counts = (
            self._planned(docs).groupBy("key").agg(F.sum("copies").alias("copies"))
        )
        return replicate_rows(docs, copy_counts, row_key("source"))

    def targets(self, sources: DataFrame) -> DataFrame:
        """Add ``target`` to ``(source_size, weight)`` rows. Only aggregates reach the driver."""
        weight = col("weight")
        cap = col("source_size") * self.max_epochs
        level, prev_num_capped = 0.0, None
        while True:
            is_capped = weight * level >= cap
            total_size, num_capped, capped_size, uncapped_weight = sources.agg(
                F.sum("source_size"),
                count_if(is_capped),
                F.sum(when(is_capped, cap).otherwise(0)),
                F.sum(when(~is_capped, weight)),
            ).first()
            if num_capped == prev_num_capped or not uncapped_weight:
                return sources.withColumn("target", least(weight * level, cap))
            level = max(
                level, (total_size * self.budget_share - capped_size) / uncapped_weight
            )
            prev_num_capped = num_capped

    def _planned(self, docs: DataFrame) -> DataFrame:
        word_count = (
            regexp_count(text_or_empty(), lit(WORD_PATTERN))
            .cast("bigint")
            .alias("size")
        )
        doc_sizes = materialize(
            docs.select(row_key("source").alias("key"), "source", word_count)
        )
        sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        # Wrap the source in a struct to make the join key null-safe.
        source_key = struct("source").alias("origin")
        allocations = self.targets(materialize(self.weighting(sources)))
        targets = Snapshot(allocations.select(source_key, "source_size", "target"))

        hashed = doc_sizes.withColumn("lot", xxhash64(lit(self.seed), "key"))
        cumulative = prefix_scan(hashed, ["lot", "key"], ["source"], sums=["size"])
        offsets = cumulative.select("key", "size", "size_before", source_key)
        epochs = floor(try_divide("target", "source_size"))
        remainder = col("target") - epochs * col("source_size")
        in_partial_epoch = col("size_before") + col("size") / 2 < remainder
        copies = when(col("size") > 0, epochs + in_partial_epoch.cast("int")).otherwise(
            0
        )
        return skew_aware_join(offsets, targets, ["origin"], "left").withColumn(
            "copies", copies
        )


STANDARD_MIX = Mix(round_robin_weights([1, 2, 3]))


def source_mix_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-document sampling plan for the standard mix."""
    return STANDARD_MIX.plan(read_corpus(spark, data_dir))
