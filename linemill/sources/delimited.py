"""Read and write delimited text files, with optional sorting and partitioning."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    get,
    greatest,
    length,
    lit,
    replace,
    row_number,
    sha2,
    size,
    split,
    substring_index,
    url_decode,
    url_encode,
    when,
)
from pyspark.sql.types import StringType, StructType

from linemill.operators.columns import evaluate_once
from linemill.operators.joins import skew_aware_join
from linemill.operators.ordering import global_sort
from linemill.operators.skew import rebalance
from linemill.runtime import filesystem
from linemill.runtime.scratch import materialize
from linemill.sources.lines import (
    BYTE_ORDER_MARK,
    BOM_FILES_TABLE,
    relative_output_path,
    read_text_files,
)
from linemill.sources.raw_files import find_files, read_ranges

NULL_MARKER = r"\N"

# PostgreSQL text format escapes, in the order they are applied. The backslash is encoded in octal
# so that no escape contains a double backslash, which allows unescaping by simple replacement.
# The byte order mark (BOM) is also encoded in octal, as readers strip it from the start of a file.
_ESCAPES = {
    "\\": r"\134",
    "\t": r"\t",
    "\n": r"\n",
    "\r": r"\r",
    "\ufeff": r"\357\273\277",
}
# These separators never occur in numbers, timestamps or escape sequences.
_ESCAPABLE_SEPARATORS = ("\t", ",", ";", "|")

_EMPTY_PARTITION_LABEL = "~"
_NULL_PARTITION_LABEL = "~null"
_DIGEST_PREFIX = "~~"
_MAX_PARTITION_LABEL_LENGTH = 200
_LONG_PARTITION_VALUES_TABLE = "_long_routes"


def write_delimited(
    df: DataFrame,
    path: str,
    *,
    route_by: str | None = None,
    few_routes: bool = False,
    order_by: Sequence[str] = (),
    stored: bool = False,
    fields: Sequence[str] | None = None,
    separator: str = "\t",
    escape: bool = False,
) -> None:
    r"""Write one delimited line per row, overwriting any existing output at ``path``.

    Small sidecar tables record what cannot be recovered from the files alone: partition values
    that are too long for a directory name, and files whose first line starts with a BOM.

    :param route_by: the column to partition the output by, as ``<column>=<value>`` directories.
    :param few_routes: let every task write to every partition. This skips the shuffle that
        otherwise prevents a high-cardinality partition column from producing many small files.
    :param order_by: columns to sort each partition by, across its files in file name order.
    :param stored: the rows are read directly from files, so the sort may safely split ties.
    :param fields: the columns to write; by default all but ``route_by``. Null is written as ``\N``.
    :param escape: escape separators, line breaks and backslashes, so that any string round-trips.
    """
    if fields is None:
        fields = [name for name in df.columns if name != route_by]
    field_cols = []
    for name in fields:
        field_col = col(name).cast("string")
        if escape and isinstance(df.schema[name].dataType, StringType):
            field_col = _replace_all(field_col, _get_escape_pairs(separator))
        field_cols.append(coalesce(field_col, lit(NULL_MARKER)))
    line = concat_ws(separator, *field_cols)
    partition_cols = []
    partition_keys = []
    if route_by:
        df = df.withColumn(
            "_route", encode_partition_value(col(route_by).cast("string"))
        )
        partition_cols.append(col("_route").alias(route_by))
        partition_keys.append("_route")
    is_hashed = (
        col("_route").startswith(_DIGEST_PREFIX) if partition_keys else lit(False)
    )
    observation = Observation()
    bom_count = count_if(field_cols[0].startswith(BYTE_ORDER_MARK))
    output_df = df.observe(
        observation, bom_count.alias("marks"), count_if(is_hashed).alias("long_routes")
    )

    if order_by:
        output_df = global_sort(output_df, [*partition_keys, *order_by], stored)
    elif partition_keys and not few_routes:
        output_df = rebalance(output_df, "_route")
    writer = output_df.select(line.alias("_line"), *partition_cols).write.mode(
        "overwrite"
    )
    writer = writer.option("partitionOverwriteMode", "static")
    (writer.partitionBy(route_by) if route_by else writer).text(path)

    # Spark prunes the plan upstream of an empty shuffle, including its observed metrics.
    if filesystem.size(df.sparkSession, path):
        if observation.get["marks"]:
            _marked_files(df.sparkSession, path).write.parquet(
                f"{path}/{BOM_FILES_TABLE}"
            )
        if observation.get["long_routes"]:
            long_values_df = (
                df.filter(is_hashed)
                .select("_route", col(route_by).cast("string"))
                .distinct()
            )
            long_values_df.toDF("_label", "_long_route").write.parquet(
                f"{path}/{_LONG_PARTITION_VALUES_TABLE}"
            )


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    *,
    route_by: str | None = None,
    free_text: str | None = None,
    separator: str = "\t",
    escape: bool = False,
    with_line_id: bool = False,
) -> DataFrame:
    """Read the output of :func:`write_delimited` using the given ``schema``.

    :param route_by: the partition column, whose value is parsed from the directory name.
    :param free_text: the only unescaped column that may contain the separator; by default the last.
    :param with_line_id: prepend a ``line_id`` column that sorts the rows in file order.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    field_names = [name for name in schema.names if name != route_by]
    field_cols = _extract_fields(field_names, free_text or field_names[-1], separator)
    if escape:
        unescape_pairs = [
            (escaped, char) for char, escaped in reversed(_get_escape_pairs(separator))
        ]
        field_cols = {
            name: when(c != NULL_MARKER, _replace_all(c, unescape_pairs))
            for name, c in field_cols.items()
        }

    lines = read_text_files(spark, path)
    if route_by:
        label = substring_index(substring_index("line_id.file", "=", -1), "/", 1)
        lines = evaluate_once(lines, _label=label)
        field_cols[route_by] = decode_partition_value(col("_label"))
        if filesystem.exists(spark, f"{path}/{_LONG_PARTITION_VALUES_TABLE}"):
            long_values_df = spark.read.parquet(
                f"{path}/{_LONG_PARTITION_VALUES_TABLE}"
            )
            lines = skew_aware_join(lines, long_values_df, ["_label"], "left")
            field_cols[route_by] = coalesce("_long_route", field_cols[route_by])
    return evaluate_once(lines, _pieces=split("line", re.escape(separator))).select(
        *(["line_id"] if with_line_id else []),
        *(
            field_cols[field.name].try_cast(field.dataType).alias(field.name)
            for field in schema
        ),
    )


def number_sorted_rows(df: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Convert the ``line_id`` read from sorted output to a 1-based row number per partition.

    The row number is the position within the file plus the row count of all preceding files, so
    no materialization is needed. A sort writes one file per range, and bounds both file size and
    file count.
    """
    with_file_df = df.withColumn("_file", col("line_id.file"))
    preceding_rows = F.sum("count").over(
        Window.partitionBy(*per).orderBy("_file")
    ) - col("count")
    offsets_df = (
        with_file_df.groupBy(*per, "_file")
        .count()
        .select("_file", preceding_rows.alias("_shift"))
    )
    file_row_number = row_number().over(
        Window.partitionBy("_shift", *per).orderBy("_split", "_row")
    )
    return (
        with_file_df.join(broadcast(offsets_df), "_file")
        .withColumns({"_split": col("line_id.split"), "_row": col("line_id.row")})
        .withColumn("line_id", col("_shift") + file_row_number)
        .select(*df.columns)
    )


def encode_partition_value(value: Column) -> Column:
    """Encode a string as a directory name that needs no further quoting in paths, globs or URLs.

    Spark converts empty partition values to null, and file systems restrict the length and
    character set of names, so the value is URL-encoded with ``~`` in place of ``%``. The empty
    string becomes ``~``, null becomes ``~null``, and an overlong value becomes ``~~`` followed by
    its SHA-256 digest.
    """
    encoded = _replace_all(url_encode(value), [("*", "%2A"), ("_", "%5F"), ("%", "~")])
    return (
        when(
            value.rlike(rf"\A\p{{Alnum}}[\w-]{{0,{_MAX_PARTITION_LABEL_LENGTH}}}\z"),
            value,
        )
        .when(value == "", _EMPTY_PARTITION_LABEL)
        .when(value.isNull(), _NULL_PARTITION_LABEL)
        .when(
            length(encoded) > _MAX_PARTITION_LABEL_LENGTH,
            concat(lit(_DIGEST_PREFIX), sha2(value, 256)),
        )
        .otherwise(encoded)
    )


def decode_partition_value(label: Column) -> Column:
    """Decode a label from :func:`encode_partition_value`. Hashed values are returned unchanged."""
    return (
        when(label == _EMPTY_PARTITION_LABEL, "")
        .when(
            label.startswith(_DIGEST_PREFIX)
            | ~(label.contains("~") | label.contains("+")),
            label,
        )
        .when(
            label != _NULL_PARTITION_LABEL,
            url_decode(_replace_all(label, [("~", "%")])),
        )
    )


def _marked_files(spark: SparkSession, path: str) -> DataFrame:
    bom = BYTE_ORDER_MARK.encode()
    part_files_df = find_files(spark, path).filter(col("file_name").like("part-%.txt"))
    prefixes_df = read_ranges(
        part_files_df.withColumns({"offset": lit(0), "length": lit(len(bom))})
    )
    bom_files_df = prefixes_df.filter(col("content") == lit(bom))
    return materialize(bom_files_df.select(relative_output_path().alias("place")))


def _extract_fields(
    names: Sequence[str], free_text: str, separator: str
) -> dict[str, Column]:
    """Index fields from both ends of the line, and join the remaining tokens into ``free_text``."""
    free_text_index = names.index(free_text)
    extra_token_count = size("_pieces") - len(names)
    field_cols = {
        name: get(
            "_pieces", index if index < free_text_index else extra_token_count + index
        )
        for index, name in enumerate(names)
    }
    free_text_tokens = F.slice(
        "_pieces", free_text_index + 1, greatest(extra_token_count + 1, lit(0))
    )
    field_cols[free_text] = array_join(free_text_tokens, separator)
    return field_cols


def _get_escape_pairs(separator: str) -> list[tuple[str, str]]:
    if separator not in _ESCAPABLE_SEPARATORS:
        raise ValueError(
            f"escaping needs one of the separators {_ESCAPABLE_SEPARATORS}"
        )
    escapes = dict(_ESCAPES)
    escapes.setdefault(separator, f"\\{ord(separator):03o}")
    return list(escapes.items())


def _replace_all(text: Column, replacements: Sequence[tuple[str, str]]) -> Column:
    for old, new in replacements:
        text = replace(text, lit(old), lit(new))
    return text
