"""Incremental loads stopped after a batch or in the middle of one end with the full result, once."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from feedlens.operators.sales import city_year_totals, parse_sales
from feedlens.plans import incremental
from tests.compare import assert_same_rows


def _feed(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "sales_feed.parquet")).select("file_name", "line_no", "value")
    names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    # Made-up delivery times: one file per day, and the last file missing from the table.
    files = spark.createDataFrame(
        [(n, "sales", None, dt.datetime(2026, 1, 5 + i)) for i, n in enumerate(names[:-1])],
        "file_name string, feed string, host string, delivered_at timestamp",
    )
    return lines, files, len(names)


def test_ingest_resumes_after_stops(spark, sf001):
    lines, files, n_files = _feed(spark, sf001)
    root = tempfile.mkdtemp(prefix="feedlens-ingest-")
    first = incremental.ingest_sales_files(spark, lines, files, root, max_batches=1)
    assert first.select("file_name").distinct().count() == 1
    # A run that stopped after writing batch 1's data but before recording it in the ledger.
    partial = lines.join(lines.select("file_name").distinct().orderBy("file_name").limit(2), "file_name", "left_semi")
    parse_sales(partial).withColumn("batch", F.lit(1).cast("long")).write.partitionBy("batch", "year").parquet(
        f"{root}/data/attempt=interrupted"
    )
    assert incremental.ingested_table(spark, root).count() == first.count()
    final = incremental.ingest_sales_files(spark, lines, files, root)
    again = incremental.ingest_sales_files(spark, lines, files, root)
    want = parse_sales(lines).collect()
    assert_same_rows(final.collect(), want)
    assert again.count() == len(want)
    assert len(os.listdir(f"{root}/ledger")) == n_files
    # A ledger write cut short by a crash leaves a folder without committed files; it must not block.
    os.makedirs(f"{root}/ledger/batch={n_files}/attempt=interrupted/_temporary")
    assert incremental.ingest_sales_files(spark, lines, files, root).count() == len(want)


def test_upsert_matches_totals_whatever_the_batching(spark, sf001):
    lines, files, _ = _feed(spark, sf001)
    root = tempfile.mkdtemp(prefix="feedlens-upsert-")
    incremental.upsert_city_year_totals(spark, lines, files, root, max_batches=2)
    final = incremental.upsert_city_year_totals(spark, lines, files, root)
    rerun = incremental.upsert_city_year_totals(spark, lines, files, root)
    want = city_year_totals(parse_sales(lines)).collect()
    assert_same_rows(final.collect(), want)
    assert_same_rows(rerun.collect(), want)
    one_go = incremental.upsert_city_year_totals(
        spark, lines, files.withColumn("delivered_at", F.lit(dt.datetime(2026, 1, 5))), tempfile.mkdtemp()
    )
    assert_same_rows(one_go.collect(), want)


def test_a_run_rewrites_the_totals_once(spark, sf001):
    lines, files, n_files = _feed(spark, sf001)
    root = tempfile.mkdtemp(prefix="feedlens-upsert-")
    incremental.upsert_city_year_totals(spark, lines, files, root, max_batches=1)
    incremental.upsert_city_year_totals(spark, lines, files, root)
    assert n_files > 2 and len(os.listdir(f"{root}/totals")) == len(os.listdir(f"{root}/ledger")) == 2


def test_runs_parse_only_the_files_they_load(spark, sf001, monkeypatch):
    lines, files, _ = _feed(spark, sf001)
    parsed = []

    def watched(rows, keep=()):
        parsed.append({r.file_name for r in rows.select("file_name").distinct().collect()})
        return parse_sales(rows, keep)

    monkeypatch.setattr(incremental.sales_ops, "parse_sales", watched)
    for load in (incremental.ingest_sales_files, incremental.upsert_city_year_totals):
        root = tempfile.mkdtemp(prefix="feedlens-pending-")
        parsed.clear()
        load(spark, lines, files, root, max_batches=1)
        load(spark, lines, files, root)
        load(spark, lines, files, root)
        first, rest = parsed  # the third run has nothing to load
        assert len(first) == 1 and not first & rest
