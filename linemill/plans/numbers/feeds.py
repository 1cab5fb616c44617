"""Record layouts for the five numeric feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from linemill.functions.numbers import to_double, to_int, to_long
from linemill.functions.text import tokens
from linemill.sources.layouts import Field, SplitLayout
from linemill.sources.lines import read_lines, table_path

RATINGS_LAYOUT = SplitLayout([Field("rating_key", 1), Field("rating", 2, to_double)])
HITS_LAYOUT = SplitLayout([Field("item", 1), Field("click_count", 2, to_int)])
PAYROLL_LAYOUT = SplitLayout([Field("dept", 1), Field("amount", 2, to_long)])
PAIRS_LAYOUT = SplitLayout(
    [Field("first_num", 1, to_int), Field("second_num", 2, to_int, default="0")],
    split=tokens,
)
SERIALS_LAYOUT = SplitLayout([Field("num", 1, to_int)], split=array)

FEED_LAYOUTS = {
    "ratings": RATINGS_LAYOUT,
    "hits": HITS_LAYOUT,
    "payroll": PAYROLL_LAYOUT,
    "pairs": PAIRS_LAYOUT,
    "serials": SERIALS_LAYOUT,
}


def read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read the well-formed records of ``feed`` from ``data_dir``."""
    return FEED_LAYOUTS[feed].records(
        read_lines(spark, table_path(data_dir, "number_lines"), feed=feed)
    )
