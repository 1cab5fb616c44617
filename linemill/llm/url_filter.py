"""Allow or block pages by URL, without a join or running Python on the executors.

A rule such as ``example.org/en/`` matches URLs on that host or any subdomain whose path starts
with the rule's path. A URL can therefore match only a few candidate keys, each a host suffix plus
a path prefix. A Bloom filter cascade over all candidate keys in the corpus identifies exactly which
are rules. The pages themselves are never shuffled, so a very common host causes no skew.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    greatest,
    left,
    lit,
    pmod,
    raise_error,
    regexp_extract,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    xxhash64,
)

from linemill.llm.bloom_cascade import BloomCascade
from linemill.llm.corpus import ascii_lower, read_corpus
from linemill.operators.columns import evaluate_once
from linemill.runtime.scratch import Snapshot, materialize
from linemill.runtime.session import create_local_dataframe

STANDARD_RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)
RULES_PER_CASCADE = 1_000_000

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_VERDICTS = ("allow", "block")


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    rules_per_cascade: int = RULES_PER_CASCADE,
) -> DataFrame:
    """Return each input row as a ``page`` struct, with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has the columns ``rule`` and ``verdict``. The longest matching rule applies, with
    ties broken by the longer host. A rule listed with both verdicts blocks; rules containing a
    null are ignored. Unmatched pages get the ``default`` verdict. Host and path are empty if
    ``url`` is null or has no ``://``. Duplicate pages are preserved.

    Each cascade is serialized with the tasks and holds about ``rules_per_cascade`` rules (a few
    megabytes). Larger rule sets are split into shards, with one pass per shard.
    """
    if default not in _VERDICTS:
        raise ValueError(f"default must be one of {_VERDICTS}, not {default!r}")
    normalised = _normalise_rules(rules)
    keys = _candidate_keys(
        normalised.metrics["label_counts"], normalised.metrics["path_lengths"]
    )
    url = coalesce("url", lit(""))
    result = pages.select(
        struct("*").alias("page"),
        ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        _precedence(lit(None).cast("string"), lit(default == "block")).alias("best"),
    )
    universe = result.select(explode(keys).alias("key"))
    num_shards = math.ceil(normalised.count / rules_per_cascade)
    for shard in range(num_shards):
        shard_rules = normalised.rows.filter(
            pmod(xxhash64("key"), lit(num_shards)) == shard
        )
        result = _with_best_rule(
            materialize(result) if shard else result, keys, shard_rules, universe
        )
    verdict = when(col("best.blocks"), "block").otherwise("allow")
    return result.select("page", "host", "path", "best.rule", verdict.alias("verdict"))


def filter_allowed_pages(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return the pages allowed by :func:`apply_url_rules`, with their original columns."""
    return (
        apply_url_rules(pages, rules, default)
        .filter(col("verdict") == "allow")
        .select("page.*")
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict under the standard rules."""
    rules = create_local_dataframe(spark, STANDARD_RULES, "rule string, verdict string")
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).select(
        "page.page_id", "host", "path", "rule", "verdict"
    )


def _normalise_rules(rules: DataFrame) -> Snapshot:
    """Deduplicate rules to ``(key, blocks)``, collecting host label counts and path lengths."""
    rule = col("rule")
    key = col("key")
    verdict = col("verdict")
    verdict_error = raise_error(
        concat(lit("a verdict must be allow or block, not "), verdict)
    )
    is_blocking = when(verdict.isin(*_VERDICTS), verdict == "block").otherwise(
        verdict_error
    )
    return Snapshot(
        rules.dropna(subset=["rule", "verdict"])
        .groupBy(concat(ascii_lower(_rule_host(rule)), _rule_path(rule)).alias("key"))
        .agg(F.max(is_blocking).alias("blocks")),
        label_counts=collect_set(size(split(_rule_host(key), r"\."))),
        path_lengths=collect_set(F.length(_rule_path(key))),
    )


def _candidate_keys(label_counts: list[int], path_lengths: list[int]) -> Column:
    """Build a row's candidate keys from ``host`` suffixes and ``path`` prefixes of given sizes."""
    counts, lengths = (
        lit(sorted(x)).cast("array<int>") for x in (label_counts, path_lengths)
    )

    def build_keys(label_count: Column) -> Column:
        host_suffix = call_function(
            "substring_index", col("host"), lit("."), -label_count
        )
        return transform(
            lengths, lambda length: concat(host_suffix, left("path", length))
        )

    return array_distinct(flatten(transform(counts, build_keys)))


def _with_best_rule(
    pages: DataFrame, keys: Column, rules: DataFrame, universe: DataFrame
) -> DataFrame:
    """Update ``best`` where ``rules`` contains a match with higher precedence."""
    rule_cascade = BloomCascade.build(rules, universe)
    block_cascade = BloomCascade.build(rules.filter("blocks"), rules)
    matches = F.filter(keys, rule_cascade.contains)
    ranked = transform(
        matches, lambda rule: _precedence(rule, block_cascade.contains(rule))
    )
    updated = evaluate_once(pages, better=greatest("best", array_max(ranked)))
    return updated.drop("best").withColumnRenamed("better", "best")


def _precedence(rule: Column, is_blocking: Column) -> Column:
    return struct(
        F.length(rule).alias("length"),
        F.length(_rule_host(rule)).alias("host_length"),
        rule.alias("rule"),
        is_blocking.alias("blocks"),
    )


def _rule_host(rule: Column) -> Column:
    return substring_index(rule, "/", 1)


def _rule_path(rule: Column) -> Column:
    return substr(rule, F.length(_rule_host(rule)) + 1)
