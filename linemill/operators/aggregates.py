"""Grouped aggregates that use map-side partial aggregation, so hot keys shuffle few rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bitwise_not,
    col,
    collect_list,
    count,
    floor,
    greatest,
    lit,
    log2,
    max_by,
    sort_array,
    struct,
)

from linemill.functions.numbers import divide_toward_zero

_MANTISSA_BITS = 53
_SMALLEST_EXPONENT = -1074
_EXPONENTS_PER_BIN = 8


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the highest ``order_by`` per key. Tied rows must be exact duplicates."""
    value_cols = [name for name in df.columns if name not in (*keys, order_by)]
    return df.groupBy(*keys).agg(
        F.max(order_by).alias(order_by),
        *(max_by(name, order_by).alias(name) for name in value_cols)
    )


def max_with_tie_breaks(score: str, *tie_breaks: str) -> Column:
    """Aggregate to a struct of the highest integer ``score`` and its lowest ``tie_breaks``."""
    # Bitwise NOT reverses the sort order and, unlike negation, cannot overflow.
    sort_key = struct(bitwise_not(score).alias("_rank"), *tie_breaks, score)
    return F.min(sort_key).dropFields("_rank")


def truncated_mean(column: str) -> Column:
    """Aggregate an integer column to its exact mean, truncated toward zero."""
    return divide_toward_zero(F.sum(column), count(column))


class ReproducibleMean:
    """Compute the mean of a column of finite doubles, bitwise identical for any row order.

    ``avg`` sums doubles in arrival order, so its rounding depends on the partitioning, and it
    overflows on very large values. This class groups values of similar magnitude into a ``bin``
    where all are integer multiples of one power of two, and ``totals`` sums the multiples exactly::

        mean.of_bins(df.groupBy("key", mean.bin).agg(*mean.totals), ["key"], "mean")
    """

    def __init__(self, column: str):
        exponent = floor(log2(F.abs(column)) / _EXPONENTS_PER_BIN) * _EXPONENTS_PER_BIN
        unit = F.pow(
            lit(2.0), greatest(exponent - _MANTISSA_BITS, lit(_SMALLEST_EXPONENT))
        )
        multiple = (col(column) / unit).cast("bigint").cast("decimal(28, 0)")
        self.bin = unit.alias("unit")
        self.totals = [F.sum(multiple).alias("units"), count(column).alias("values")]

    @staticmethod
    def of_bins(bins: DataFrame, keys: Sequence[str], alias: str) -> DataFrame:
        """Combine each key's bins (at most 263) into a mean, in descending order of magnitude."""
        per_key = bins.groupBy(*keys).agg(
            sort_array(collect_list(struct("unit", "units")), asc=False).alias("bins"),
            F.sum("values").alias("values"),
        )

        def add_bin(acc: Column, bin_total: Column) -> Column:
            return acc + bin_total.units.cast("double") / col("values") * bin_total.unit

        return per_key.select(*keys, aggregate("bins", lit(0.0), add_bin).alias(alias))
