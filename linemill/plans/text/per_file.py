"""Per-file word counts that shuffle either raw text or partial counts, whichever is smaller."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, octet_length, struct, when

from linemill.runtime import settings

# Above roughly 10,000 words, a file has enough repeats that its counts are smaller than its text.
_SHORT_FILE_BYTES = 64 * 2**10
_MOST_LISTED_FILES = 10_000
_SHORT_WORD_BYTES = 4
# A task holds each count in the partial aggregate, final aggregate and any later shuffle buffer.
_COUNT_SIZE_MULTIPLIER = 3


def count_per_file(
    lines: DataFrame, count: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute ``count(lines)``, where ``count`` aggregates words by ``file_name``.

    A short file's counts are larger than its text. If most of the text is in short files, the
    lines are repartitioned by file name, so the aggregation needs no further shuffle. Otherwise,
    and for files too large for one task, words are aggregated map-side and the partial counts are
    shuffled. The same applies to input that fits in one task, which is not worth repartitioning.

    Eagerly scans ``lines`` once to collect file sizes. The sizes only affect partitioning.
    """
    spark = lines.sparkSession
    lines = lines.filter(col("line") != "")
    task_bytes = (
        settings.get_task_rows(spark) * _SHORT_WORD_BYTES // _COUNT_SIZE_MULTIPLIER
    )
    total_bytes, short_file_bytes, oversized = _collect_file_size_stats(
        lines, task_bytes
    )
    if total_bytes <= task_bytes or short_file_bytes <= total_bytes / 2:
        return count(lines)

    min_tasks = _COUNT_SIZE_MULTIPLIER * spark.sparkContext.defaultParallelism
    num_tasks = max(min_tasks, math.ceil(total_bytes / task_bytes))
    if not oversized:
        return count(lines.repartition(num_tasks, "file_name"))

    file_name = col("file_name")
    is_oversized = file_name.isin(oversized) | (
        file_name.isNull() & lit(None in oversized)
    )
    repartitioned = lines.filter(~is_oversized.eqNullSafe(True)).repartition(
        num_tasks, "file_name"
    )
    return count(repartitioned).unionByName(count(lines.filter(is_oversized)))


def _collect_file_size_stats(
    lines: DataFrame, task_bytes: int
) -> tuple[int, int, list[str | None]]:
    """Return total bytes, bytes in short files, and the largest files above ``task_bytes``.

    The list of file names is capped. Any omitted file is no larger than those listed, so it holds
    only a tiny fraction of the text.
    """
    size = col("size")
    files = lines.groupBy("file_name").agg(F.sum(octet_length("line")).alias("size"))
    largest = (
        files.filter(size > task_bytes).orderBy(size.desc()).limit(_MOST_LISTED_FILES)
    )
    # Wrap the name in a struct so that collect_list does not drop a null.
    largest_names = largest.agg(collect_list(struct("file_name"))).scalar()
    totals = files.agg(F.sum(size), F.sum(when(size <= _SHORT_FILE_BYTES, size)))
    total_bytes, short_file_bytes, oversized = totals.select("*", largest_names).first()
    return (
        total_bytes or 0,
        short_file_bytes or 0,
        [file_name for (file_name,) in oversized],
    )
