"""Approximate jobs against exact answers: heavy hitters, quantile ranks, distinct counts, samples."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from feedlens.operators import access as access_ops
from feedlens.operators import sales as sales_ops
from feedlens.operators import sketches, traffic
from tests.conftest import data_root


@pytest.fixture(scope="module")
def requests(spark):
    raw = spark.read.parquet(os.path.join(data_root(), "sf0.1", "access_feed.parquet"))
    return access_ops.parse_access_log(raw).cache()


def test_heavy_hitters_meet_their_bounds(requests):
    n = requests.count()
    exact = {r.resource: r.c for r in requests.groupBy("resource").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.resource: r.requests_est for r in sketches.approx_top_resources(requests).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.005 * n for k in got)
    assert all(abs(est - exact[k]) <= 0.001 * n for k, est in got.items())


def _rank_ok(values: list, target: float, q: float, slack: float) -> bool:
    """Whether ``target`` sits at some position within ``slack`` of q * n in the sorted values."""
    ordered = sorted(values, key=lambda v: (math.isnan(v), v))
    n = len(ordered)
    positions = [i for i, v in enumerate(ordered, start=1) if v == target or (math.isnan(v) and math.isnan(target))]
    return any(abs(p - q * n) <= slack * n + 1 for p in positions)


def test_size_quantiles_fall_within_one_percent_of_rank(requests):
    sizes: dict[str, list] = {}
    for r in requests.select(access_ops.status_class(F.col("status")).alias("c"), "response_size").collect():
        sizes.setdefault(r.c, []).append(r.response_size)
    for row in sketches.response_size_quantiles(requests).collect():
        values = sizes[row.status_class]
        assert row.requests == len(values)
        for q, v in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            assert _rank_ok(values, v, q, 0.01), (row.status_class, q, v)


def test_price_quantiles_put_nan_above_every_number(spark):
    # Made-up prices: one city whose top fifth is NaN, one with infinities and NaN.
    lines = [("f", i, f"2023-01-01 A p {i}") for i in range(1, 81)]
    lines += [("f", 100 + i, "2023-01-01 A p NaN") for i in range(20)]
    lines += [("f", 200, "2023-01-01 B p Infinity"), ("f", 201, "2023-01-01 B p 1"), ("f", 202, "2023-01-01 B p NaN")]
    sales = sales_ops.parse_sales(spark.createDataFrame(lines, "file_name string, line_no bigint, value string"))
    got = {r.city: r for r in sales_ops.price_quantiles_by_city(sales).collect()}
    assert got["A"].lines == 100 and 49 <= got["A"].p50 <= 52 and math.isnan(got["A"].p90)
    assert got["B"].p50 == math.inf and math.isnan(got["B"].p90)


def test_approx_distinct_clients_within_five_percent(spark):
    raw = spark.read.parquet(os.path.join(data_root(), "sf0.1", "access_feed.parquet"))
    timed = access_ops.parse_access_time(raw).cache()
    exact = {r.day: r.clients for r in traffic.distinct_clients_per_day(timed).collect()}
    approx = {r.day: r.clients_est for r in traffic.approx_distinct_clients_per_day(timed).collect()}
    again = {r.day: r.clients_est for r in traffic.approx_distinct_clients_per_day(timed).collect()}
    assert approx == again and set(approx) == set(exact)
    assert all(abs(approx[d] - exact[d]) <= max(0.05 * exact[d], 2) for d in exact)
    timed.unpersist()


def test_sample_is_repeatable_and_proportional(requests):
    a = access_ops.sample_requests_by_status(requests, 0.05, seed=3)
    b = access_ops.sample_requests_by_status(requests, 0.05, seed=3)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    totals = {r.status: r.c for r in requests.groupBy("status").agg(F.count(F.lit(1)).alias("c")).collect()}
    picked = {r.status: r.c for r in a.groupBy("status").agg(F.count(F.lit(1)).alias("c")).collect()}
    for status, n in totals.items():
        k = picked.get(status, 0)
        assert abs(k - 0.05 * n) <= 4 * math.sqrt(n * 0.05 * 0.95) + 1, (status, k, n)


def test_sample_job_repeats_across_runs(spark):
    from feedlens.plans import access_jobs

    folder = os.path.join(data_root(), "sf0.01")
    first = sorted(map(tuple, access_jobs.sample_requests_by_status(spark, folder, 0.05, 11).collect()))
    second = sorted(map(tuple, access_jobs.sample_requests_by_status(spark, folder, 0.05, 11).collect()))
    assert first == second and len(first) > 0


def test_price_quantiles_and_distinct_products_meet_bounds(spark):
    lines = spark.read.parquet(os.path.join(data_root(), "sf0.1", "sales_feed.parquet")).select("file_name", "line_no", "value")
    sales = sales_ops.parse_sales(lines).cache()
    prices: dict[str, list] = {}
    products: dict[str, set] = {}
    for r in sales.where(F.col("product").isNotNull()).select("city", "price", "product").collect():
        prices.setdefault(r.city, []).append(r.price)
        products.setdefault(r.city, set()).add(r.product)
    for row in sales_ops.price_quantiles_by_city(sales).collect():
        values = prices[row.city]
        assert row.lines == len(values)
        assert _rank_ok(values, row.p50, 0.5, 0.01) and _rank_ok(values, row.p90, 0.9, 0.01), row
    for row in sales_ops.approx_distinct_products_per_city(sales).collect():
        exact = len(products[row.city])
        assert row.lines == len(prices[row.city])
        assert abs(row.products_est - exact) <= max(0.05 * exact, 2), (row, exact)
    sales.unpersist()


def test_heavy_hitters_with_one_resource_holding_a_third(spark):
    # Made-up skewed traffic: '/hot' is a third of all requests, '/warm' 1.2%, '/cool' 0.4%,
    # the rest spread over many rarely requested paths, across many partitions.
    n = 60_000
    df = spark.range(n).repartition(16).select(
        F.when(F.col("id") % 3 == 0, F.lit("/hot"))
        .when(F.col("id") % 1000 < 18, F.lit("/warm"))
        .when(F.col("id") % 1000 < 24, F.lit("/cool"))
        .otherwise(F.concat(F.lit("/p"), (F.col("id") % 20_000).cast("string")))
        .alias("resource")
    )
    exact = {r.resource: r.c for r in df.groupBy("resource").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.resource: r.requests_est for r in sketches.approx_top_resources(df).collect()}
    assert exact["/warm"] >= 0.01 * n and exact["/cool"] < 0.005 * n
    assert {k for k, c in exact.items() if c >= 0.01 * n} == {"/hot", "/warm"}
    assert {"/hot", "/warm"} <= set(got) and "/cool" not in got
    assert all(exact[k] >= 0.005 * n and abs(got[k] - exact[k]) <= 0.001 * n for k in got)
