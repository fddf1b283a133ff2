"""Order of delivery, renumbered copies, repeatable samples and empty inputs. All lines are made up for the tests."""

from __future__ import annotations

import os
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedlens.operators import access, graph, sales, sales_quality, sketches
from feedlens.plans import reports
from feedlens.streaming import jobs
from feedlens.streaming.io import AppendTable


def test_ingest_keeps_every_record_when_files_arrive_newest_first(spark, sf001, scratch):
    feed = spark.read.parquet(f"{sf001}/access_feed.parquet")
    want = access.parse_access_time(feed).select("file_name", "line_no").distinct().count()
    cuts = feed.select(F.percentile_approx("ingest_ts", [0.25, 0.5, 0.75])).first()[0]
    base = os.path.join(scratch, uuid.uuid4().hex)
    landing, out, checkpoint = (os.path.join(base, x) for x in ("landing", "out", "checkpoint"))
    bounds = [None, *cuts, None]
    for i in reversed(range(4)):  # a file and a restart for each quarter of the time, the last first
        part = feed.where((F.lit(True) if bounds[i] is None else F.col("ingest_ts") >= bounds[i]) & (F.lit(True) if bounds[i + 1] is None else F.col("ingest_ts") < bounds[i + 1]))
        part.coalesce(1).write.mode("append").parquet(landing)
        jobs.access_ingest_stream(spark, landing, out, checkpoint)
    stored = AppendTable(out, jobs.INGESTED, ["file_name", "line_no"], "file_name").read(spark)
    assert stored.count() == stored.select("file_name", "line_no").distinct().count() == want
    assert stored.columns == jobs.INGESTED.names


def test_sample_is_the_same_for_any_partitions(spark, sf001):
    requests = access.parse_access_log(spark.read.parquet(f"{sf001}/access_feed.parquet"))
    one, many = [Counter(map(tuple, access.sample_requests_by_status(requests.repartition(n)).collect())) for n in (1, 7)]
    assert one == many and 80 < one.total() < 190
    assert access.sample_requests_by_status(requests, fraction=1.0).count() == requests.count()
    raw = spark.read.parquet(f"{sf001}/access_feed.parquet")
    assert Counter(map(tuple, access.sample_requests_by_status(requests, lines=raw).collect())) == one


def test_redeliveries_by_order_of_lines(spark):
    content = [f"2024-01-0{i} Paris tea {i}.50" for i in range(1, 6)]
    numbers = {"a": [1, 2, 3, 4, 5], "shifted": [11, 12, 13, 14, 15], "gaps": [1, 9, 200_000, 200_001, 900_000], "turned": [5, 4, 3, 2, 1]}
    rows = [(name, n, line) for name, places in numbers.items() for n, line in zip(places, content)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, value string")
    files = spark.createDataFrame([("a", None, None, None)], "file_name string, feed string, host string, delivered_at timestamp")
    got = sales_quality.sales_file_redeliveries(lines, files).collect()
    assert sorted((r.file_name, r.original_file, r.lines) for r in got) == [("gaps", "a", 5), ("shifted", "a", 5)]


@pytest.mark.parametrize("end", ["\u0085", "\u2028", "\u2029"])
def test_price_with_a_line_separator_is_bad_everywhere(spark, end):
    lines = spark.createDataFrame([("f", 1, f"2024-01-01 Paris tea 12.5{end}")], "file_name string, line_no long, value string")
    assert sales.parse_sales(lines).first().price == 0.0
    assert [r.reason for r in sales_quality.sales_rejects(lines).collect()] == ["bad_price"]


def test_day_export_of_logs_without_a_time(spark, scratch):
    schema = "file_name string, line_no long, value string, ingest_ts timestamp"
    line = '10.0.0.1 - - [99/Foo/2025:00:00:00 +0000] "GET / HTTP/1.1" 200 5'
    for name, rows in (("none", []), ("untimed", [("f", 1, line, None)])):
        folder = os.path.join(scratch, f"{name}-{uuid.uuid4().hex}")
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/access_feed.parquet")
        got = reports.access_partitioned_export(spark, folder)
        assert dict(got.dtypes)["day"] == "date" and got.count() == len(rows)


def test_rollup_of_nothing_has_a_grand_total(spark):
    none = spark.createDataFrame([], "city string, year string, price double")
    assert [tuple(r) for r in sales.city_year_rollup(none).collect()] == [("all", None, None, None)]


def test_small_share_reports_all_heavy_resources(spark):
    requests = spark.range(50_000).select(F.concat(F.lit("/r"), F.col("id") % 500).alias("resource"))
    assert sketches.approx_top_resources(requests, share=0.001).count() == 500


def test_rank_that_does_not_converge_is_an_error(spark):
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "c", 2.0)], "src string, dst string, weight double")
    nodes = edges.select(F.col("src").alias("node"))
    with pytest.raises(RuntimeError, match="converge"):
        graph.stationary_rank(edges, nodes, damping=0.999, max_iterations=6)
