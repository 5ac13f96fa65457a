"""Tests for exact membership in the Bloom filter cascade and for URL rule matching."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, format_string

from starwright.llm.bloom import build_cascade
from starwright.llm.queries import URL_RULES, URL_VERDICTS_SQL, url_verdicts
from starwright.llm.url_filter import BLOCK, apply_url_rules
from tests.llm.corpora import query_corpus, add_conflicting_columns
from tests.support import bag, create_df, get_executed_plan

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"
EXTRA_RULES = [
    ("Bad.NET", None, "block"),
    ("both.net", "/", "allow"),
    ("both.net", "/", "block"),
    ("a.io", "/", "allow"),
    ("io", "/xy", "block"),
    ("io", "/xyz", "block"),
    (None, "/", "block"),
    ("net", "/", None),
]

# Each case is an input URL followed by the expected host, path, matching rule and verdict.
CASES = [
    (
        "https://WWW.Example.ORG/es/7?x=/#y",
        "www.example.org",
        "/es/7",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
    ("x://É.com/de/http://org/", "É.com", "/de/http://org/", "com/de/", "block"),
    ("http://a.b.c.d.bad.net", "a.b.c.d.bad.net", "", "bad.net", "block"),
    ("http://both.net/", "both.net", "/", "both.net/", "block"),
    ("http://a.io/xy", "a.io", "/xy", "a.io/", "allow"),
    ("http://a.io/xyz", "a.io", "/xyz", "io/xyz", "block"),
    ("http://net/" + "long/" * 100_000, "net", "/" + "long/" * 100_000, None, "allow"),
    ("example.org/es/", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_cascade_is_compact_and_exact_on_its_universe(spark):
    universe_df = spark.range(60_000).select(
        format_string("key %d", col("id") % 50_000)
    )
    members_df = spark.range(0, 55_000, 25).select(format_string("key %d", "id"))
    cascade = build_cascade(members_df, universe_df)
    is_member = cascade.contains(pa.array([f"key {n}" for n in range(50_000)]))
    assert is_member.nonzero()[0].tolist() == list(range(0, 50_000, 25))
    assert len(cascade.levels) > 2
    assert (
        sum(level.content.nbytes for level in cascade.levels) < 2 * members_df.count()
    )
    with pytest.raises(ValueError, match="bytes"):
        build_cascade(members_df, universe_df, max_bytes=100)


def test_applies_longest_matching_rule_without_join(spark):
    pages_df = add_conflicting_columns(
        create_df(spark, PAGES, [(None, case[0]) for case in CASES])
    )
    result_df = apply_url_rules(
        pages_df, create_df(spark, RULES, [*URL_RULES, *EXTRA_RULES])
    )
    assert bag(result_df) == Counter((None, *case[1:]) for case in CASES)
    assert "Join" not in get_executed_plan(
        result_df
    ) and "Exchange" not in get_executed_plan(result_df)


def test_no_rules_or_no_pages(spark):
    result_df = apply_url_rules(
        create_df(spark, PAGES, [(1, "a://b/c")]), create_df(spark, RULES, []), BLOCK
    )
    assert result_df.collect() == [(1, "b", "/c", None, "block")]
    assert apply_url_rules(
        create_df(spark, PAGES, []), create_df(spark, RULES, URL_RULES)
    ).isEmpty()


def test_query_matches_reference_sql(spark, medium_sources):
    expected = query_corpus(medium_sources, "pages", URL_VERDICTS_SQL)
    assert bag(url_verdicts(spark, medium_sources)) == Counter(expected)
