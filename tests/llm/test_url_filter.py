"""Tests for URL rules, blocklists and Bloom filter prefiltering."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, format_string, size

from skillsift.llm import url_filter
from skillsift.llm.bloom import BlockedBloomFilter
from tests.llm import corpus

RULE_SCHEMA = "host string, path string, verdict string"


def make_urls_df(spark, start: int, end: int):
    return spark.range(start, end).select(
        format_string("http://a.test/%d", "id").alias("url")
    )


def test_applies_url_rules_and_blocklist(spark):
    rules = [
        ("net", "/", "block"),
        ("Example.net", "/en/", "allow"),
        *(("both.test", "", verdict) for verdict in ("allow", "block", "block")),
        (None, "/", "block"),
    ]
    blocklist = [
        "http://shop.test/a?x=1&y=2",
        "http://example.net/en/1",
        None,
        "no host",
    ]
    expected = [
        ("http://A.NET/x?q#f", "a.net", "/x", "net/", "block"),
        ("http://a.net", "a.net", "", None, "allow"),
        ("http://planet/", "planet", "/", None, "allow"),
        ("http://example.net/en/1", "example.net", "/en/1", "example.net/en/", "allow"),
        (
            "x://É.b.example.net/en/",
            "É.b.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://both.test?to=http://a.net/", "both.test", "", "both.test", "block"),
        (
            "https://www.shop.test:443/a/?y=2&ref=3&x=1",
            "www.shop.test:443",
            "/a/",
            None,
            "block",
        ),
        ("http://shop.test/a?x=2", "shop.test", "/a", None, "allow"),
        ("no host", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ] * 2
    pages_df = corpus.with_conflicting_columns(
        spark.createDataFrame([row[:1] for row in expected], "url string")
    )
    blocklist = spark.createDataFrame([(url,) for url in blocklist], "url string")
    result_df = url_filter.apply_url_rules(
        pages_df, spark.createDataFrame(rules, RULE_SCHEMA), blocklist
    )
    actual = result_df.select("url", "host", "path", "rule", "verdict").collect()
    assert Counter(actual) == Counter(expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BlockedBloomFilter(make_urls_df(spark, 0, 20_000).toDF("key"))
    n_hits = F.sum(size(bloom.possible_hits(array("url"))))
    assert make_urls_df(spark, 0, 20_000).select(n_hits).first()[0] == 20_000
    assert make_urls_df(spark, 20_000, 120_000).select(n_hits).first()[0] < 300


def test_join_removes_false_positives_from_saturated_bloom_filter(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "_MAX_BROADCAST_BYTES", 0)
    pages_df = make_urls_df(spark, 0, 3000)
    blocklist_df = make_urls_df(spark, 2000, 9000)
    result_df = url_filter.apply_url_rules(
        pages_df, spark.createDataFrame([], RULE_SCHEMA), blocklist_df, 64
    )
    assert dict(result_df.groupBy("verdict").count().collect()) == {
        "allow": 2000,
        "block": 1000,
    }


def test_accepts_empty_input_and_rejects_unknown_verdict(spark):
    pages_df = make_urls_df(spark, 0, 0)
    assert (
        url_filter.apply_url_rules(
            pages_df, spark.createDataFrame([], RULE_SCHEMA)
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="allow or block"):
        url_filter.apply_url_rules(
            pages_df, spark.createDataFrame([("net", "/", "maybe")], RULE_SCHEMA)
        )
