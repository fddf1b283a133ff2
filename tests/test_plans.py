"""Physical plans: scans read only the columns a job needs, and the hot paths stay in the JVM."""

from __future__ import annotations

from feedlens.operators.access_quality import access_dedup
from feedlens.plans import access_jobs, sales_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_access_scans_prune_unused_columns(spark, sf001):
    plan = _plan(access_jobs.request_stats(spark, sf001))
    assert "ReadSchema: struct<value:string>" in plan
    late = _plan(access_jobs.late_arrivals(spark, sf001))
    assert "ingest_ts" in late


def test_hot_paths_have_no_python_evaluation(spark, sf001):
    for df in (
        sales_jobs.sales_by_city_year(spark, sf001),
        access_jobs.top_ips(spark, sf001),
        access_jobs.client_activity(spark, sf001),
        access_jobs.sessionize_clients(spark, sf001),
    ):
        plan = _plan(df)
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_deduplication_hashes(spark, sf001):
    plan = _plan(access_dedup(spark.read.parquet(f"{sf001}/access_feed.parquet")))
    assert "HashAggregate" in plan and "SortAggregate" not in plan
