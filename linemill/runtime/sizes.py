"""In-memory size estimation for DataFrames, since compressed file size is a poor proxy."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8
_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


def estimate_total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression estimating the size of ``df`` in a hash table, in bytes.

    Nested values are measured by their string representation.
    """
    fixed_row_bytes = _ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(df.columns)
    variable_size_exprs = [
        f"coalesce(sum(octet_length(string(`{field.name}`))), 0)"
        for field in df.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    ]
    return expr(" + ".join([f"count(*) * {fixed_row_bytes}", *variable_size_exprs]))
