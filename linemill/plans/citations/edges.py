"""Parse citation lines into a graph edge list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from linemill.runtime.scratch import materialize
from linemill.sources.lines import read_table

# Up to 18 digits fit in a bigint; rejecting leading zeros gives each patent one canonical form.
_CITATION_PATTERN = r"\A[1-9][0-9]{0,17},[1-9][0-9]{0,17}\z"


def parse_citation_edges(lines: DataFrame) -> DataFrame:
    """Parse distinct edges from citing ``src`` to cited ``dst``, excluding self-citations."""
    citing, cited = (
        substring_index("line", ",", side).try_cast("bigint") for side in (1, -1)
    )
    return (
        lines.filter(col("line").rlike(_CITATION_PATTERN))
        .select(citing.alias("src"), cited.alias("dst"))
        .filter(col("src") != col("dst"))
        .distinct()
    )


def read_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the citation lines in ``data_dir`` and apply :func:`parse_citation_edges`."""
    return parse_citation_edges(read_table(spark, data_dir, "citation_lines"))


def materialize_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and materialize the edges so that multi-pass analyses parse them only once."""
    return materialize(read_edges(spark, data_dir))
