"""URL parts, host rules and the exact answer of the list behind the Bloom filter."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedlens.llm import url_filter


@pytest.mark.parametrize(
    ("url", "host", "path", "rule", "verdict"),
    [
        ("https://Blog.Example.NET/en/1?x=/de/", "blog.example.net", "/en/1", "example.net/en/", "allow"),
        ("http://example.net/fr/1", "example.net", "/fr/1", "net/", "block"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://notexample.com/de/1", "notexample.com", "/de/1", None, "allow"),
        ("http://a.example.com/de/#top", "a.example.com", "/de/", "example.com/de/", "block"),
        ("x://h.org?://b.net/", "h.org", "", None, "allow"),
        ("http://h.org/fr/\n1", "h.org", "/fr/\n1", "org/fr/", "allow"),
        ("no scheme.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ],
)
def test_host_path_and_rule(spark, url, host, path, rule, verdict):
    urls = spark.createDataFrame([(1, url, "own")], "page_id long, url string, verdict string")
    row = url_filter.judged(urls, urls.limit(0)).first()
    assert (row.page_id, row.host, row.path, row.rule, row.verdict) == (1, host, path, rule, verdict)


def test_listed_urls_are_found_exactly(spark):
    urls = spark.range(5000).select(F.col("id").alias("page_id"), F.concat(F.lit("https://www.shop.com/item/"), F.col("id"), F.lit("?utm_source=a&b=2&a=1#x")).alias("url"))
    urls = urls.unionByName(urls.where("page_id < 3"))
    listed = spark.range(0, 20_000, 3).select(F.concat(F.lit("http://SHOP.com:80/item/"), F.col("id"), F.lit("/?a=1&b=2")).alias("url"))
    got = url_filter.judged(urls, listed.unionByName(listed.limit(5)))
    rows = got.collect()
    assert len(rows) == 5003
    assert all(r.listed == (r.page_id % 3 == 0) and r.verdict == ("block" if r.listed else "allow") for r in rows)
    assert url_filter.judged(urls.limit(0), listed).count() == 0


def test_filter_passes_every_listed_url_and_few_others(spark):
    keys = spark.range(4000).select(F.concat(F.lit("k"), "id").alias("key"))
    bloom = url_filter.bloom_blocks(keys.where("substr(key, -1) = '0'"), 25)
    joined = keys.withColumn("block", url_filter.block_of(F.col("key"), 25)).join(bloom, "block", "left")
    for i, mask in enumerate(url_filter.block_masks(F.col("key"))):
        joined = joined.where(F.col(f"word{i}").bitwiseAND(mask) == mask)
    passed = {r.key for r in joined.collect()}
    assert {f"k{i}" for i in range(0, 4000, 10)} <= passed
    assert len(passed) < 400 + 200
