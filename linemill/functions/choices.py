"""Column expressions for bucketing and mapping values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, when


def bucket_index(value: Column, upper_bounds: Sequence[int]) -> Column:
    """Return the zero-based bucket index of ``value``. Upper bounds are inclusive."""
    return sum(((value > bound).cast("int") for bound in upper_bounds), lit(0))


def map_value(
    value: Column, mapping: Mapping[str, Column | int], default: Column | int
) -> Column:
    """Look up ``value`` in ``mapping`` by exact match, falling back to ``default``."""
    result = lit(default)
    for key, mapped_value in mapping.items():
        result = when(value == key, mapped_value).otherwise(result)
    return result
