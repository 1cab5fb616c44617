"""Tests for Bloom filter cascades and URL filtering rules. All URLs are synthetic."""

from random import Random

from pyspark.sql.functions import col, expr

from linemill.llm.bloom_cascade import BloomCascade
from linemill.llm.sql import PAGE_VERDICTS_SQL
from linemill.llm.url_filter import (
    STANDARD_RULES,
    apply_url_rules,
    filter_allowed_pages,
    page_verdicts,
)
from linemill.runtime.session import create_local_dataframe
from tests.llm.support import assert_matches_corpus_sql, add_conflicting_columns
from tests.support import assert_rows_equal, get_physical_plan, collect_sorted_rows

RULES_SCHEMA = "rule string, verdict string"


def create_pages_df(spark, urls):
    return add_conflicting_columns(
        create_local_dataframe(spark, [(url,) for url in urls], "url string")
    )


def collect_verdicts(verdicts_df):
    return collect_sorted_rows(
        verdicts_df.select("page.url", "host", "path", "rule", "verdict")
    )


def test_multilevel_cascade_is_exact_and_compact(spark):
    universe_df = spark.range(60_000).selectExpr("id", "string(id) AS key")
    cascade = BloomCascade.build(universe_df.filter("id % 30 = 0"), universe_df)
    assert len(cascade.levels) > 3
    assert 64 * sum(len(level.words) for level in cascade.levels) < 16 * 2000
    assert (
        universe_df.filter(cascade.contains(col("key")) != expr("id % 30 = 0")).count()
        == 0
    )


def test_handles_edge_case_urls(spark):
    long_path = "/de/" + "x" * 300_000
    expected = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("http://example.org", "example.org", "", None, "allow"),
        ("http://org/?next=://a.com/de/", "org", "/", "org/", "allow"),
        (
            "://É.EXAMPLE.org/en/12#top",
            "É.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://noexample.org/es/", "noexample.org", "/es/", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        *[
            (
                f"http://example.com{long_path}",
                "example.com",
                long_path,
                "com/de/",
                "block",
            )
        ]
        * 2,
    ]
    pages_df = create_pages_df(spark, [row[0] for row in expected])
    verdicts_df = apply_url_rules(
        pages_df, create_local_dataframe(spark, STANDARD_RULES, RULES_SCHEMA)
    )
    assert_rows_equal(collect_verdicts(verdicts_df), expected)


def test_selects_longest_matching_rule_across_two_cascades(spark):
    rng = Random(0)

    def generate_host_and_path(max_length):
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_length)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, max_length)))

    rules = {
        generate_host_and_path(3): rng.choice(["allow", "block"]) for _ in range(40)
    }
    expected = []
    for host, path in (generate_host_and_path(4) for _ in range(400)):
        matches = [
            (h, p)
            for h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        longest_match = max(
            matches, key=lambda rule: (len("".join(rule)), len(rule[0])), default=None
        )
        rule = longest_match and "".join(longest_match)
        expected.append(
            (
                f"http://{host}{path}",
                host,
                path,
                rule,
                rules.get(longest_match, "block"),
            )
        )
    rule_rows = [("".join(rule), verdict) for rule, verdict in rules.items()] + [
        (None, "block")
    ]
    pages_df = create_pages_df(spark, [row[0] for row in expected])
    verdicts_df = apply_url_rules(
        pages_df,
        create_local_dataframe(spark, rule_rows, RULES_SCHEMA),
        "block",
        rules_per_cascade=20,
    )
    assert_rows_equal(collect_verdicts(verdicts_df), expected)


def test_handles_empty_rules_and_empty_pages(spark):
    pages_df = create_pages_df(spark, ["http://example.org/"])
    assert collect_sorted_rows(
        filter_allowed_pages(pages_df, create_local_dataframe(spark, [], RULES_SCHEMA))
    ) == collect_sorted_rows(pages_df)
    rules_df = create_local_dataframe(spark, STANDARD_RULES, RULES_SCHEMA)
    assert (
        collect_sorted_rows(filter_allowed_pages(create_pages_df(spark, []), rules_df))
        == []
    )


def test_sample_matches_reference_sql_without_join_shuffle_or_python_udf(
    spark, sample_dir
):
    verdicts_df = page_verdicts(spark, sample_dir)
    assert not any(
        node in get_physical_plan(verdicts_df)
        for node in ("Join", "Exchange", "Python", "Arrow")
    )
    assert_matches_corpus_sql(verdicts_df, sample_dir, PAGE_VERDICTS_SQL)
