"""Bounded-memory summaries of request streams: heavy hitters, quantiles and distinct counts.

Every sketch is merged in two levels. A global or few-group aggregate would otherwise send one
partial sketch per task of the whole job to a single final task: at a hundred thousand tasks that
one task would merge a hundred thousand sketches. Here each task feeds one of ``MERGE_BUCKETS``
buckets (by its partition id), the buckets are merged in parallel, and the last step merges at
most ``MERGE_BUCKETS`` sketches per group.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.operators.access import status_class

MERGE_BUCKETS = 1024


def task_bucket() -> Column:
    """The merge bucket of the task evaluating the row; all rows of a task share one bucket."""
    return F.pmod(F.spark_partition_id(), F.lit(MERGE_BUCKETS))


def approx_top_resources(requests: DataFrame, share: float = 0.01) -> DataFrame:
    """Every resource holding at least ``share`` of all requests, with an estimated count.

    A frequent-items sketch (``approx_top_k_accumulate`` / ``_combine`` / ``_estimate``) keeps at
    most 100 / ``share`` counters whatever the number of distinct resources. Its count error is
    then a few hundredths of ``share``, so keeping estimates of at least 95% of ``share`` reports every
    resource truly at ``share`` or above and none below half of it. No more than 2 / ``share`` can
    qualify. Spark allows a million counters, so ``share`` must be 0.0001 or more.
    """
    max_items_tracked, k = math.ceil(100 / share), math.ceil(2 / share)
    per_bucket = (
        requests.select("resource", task_bucket().alias("_bucket"))
        .groupBy("_bucket")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.expr(f"approx_top_k_accumulate(resource, {max_items_tracked})").alias("_sketch"),
        )
    )
    merged = per_bucket.agg(
        F.sum("_n").alias("_n"), F.expr(f"approx_top_k_combine(_sketch, {max_items_tracked})").alias("_sketch")
    )
    items = merged.select("_n", F.explode(F.expr(f"approx_top_k_estimate(_sketch, {k})")).alias("_it")).select(
        "_n", F.col("_it.item").alias("resource"), F.col("_it.count").cast("bigint").alias("requests_est")
    )
    return items.where(F.col("requests_est") >= 0.95 * share * F.col("_n")).select("resource", "requests_est")


def grouped_quantiles(
    rows: DataFrame, keys: list[str], value: str, fractions: list[float], kind: str = "bigint", k: int = 2000, sums: tuple[str, ...] = ()
) -> DataFrame:
    """Exact row count and KLL-sketch quantiles of ``value`` per group of ``keys``.

    With ``k`` = 2000 the normalised rank error is about 0.15%, well inside one percent. The
    quantiles come back as ``_q0``, ``_q1``, ... in the order of ``fractions``; NULL values are
    ignored by the sketch but counted in ``_rows``. Columns named in ``sums`` are added up in the same pass.
    """
    per_bucket = (
        rows.select(*keys, value, *sums, task_bucket().alias("_bucket"))
        .groupBy(*keys, "_bucket")
        .agg(F.count(F.lit(1)).alias("_rows"), *[F.sum(c).alias(c) for c in sums], F.expr(f"kll_sketch_agg_{kind}({value}, {k})").alias("_sketch"))
    )
    merged = per_bucket.groupBy(*keys).agg(
        F.sum("_rows").cast("bigint").alias("_rows"), F.expr(f"kll_merge_agg_{kind}(_sketch, {k})").alias("_sketch"), *[F.sum(c).alias(c) for c in sums]
    )
    quantiles = [
        F.expr(f"kll_sketch_get_quantile_{kind}(_sketch, {q})").alias(f"_q{i}") for i, q in enumerate(fractions)
    ]
    return merged.select(*keys, "_rows", *sums, *quantiles)


def grouped_distinct_estimate(rows: DataFrame, keys: list[str], value: str, lg_config_k: int = 14) -> DataFrame:
    """Exact row count and a HyperLogLog estimate of distinct ``value`` per group of ``keys``.

    ``lg_config_k`` = 14 keeps 16,384 registers (relative error about 0.8%); register-wise union
    makes the estimate independent of task order, so it is repeatable.
    """
    per_bucket = (
        rows.select(*keys, value, task_bucket().alias("_bucket"))
        .groupBy(*keys, "_bucket")
        .agg(F.count(F.lit(1)).alias("_rows"), F.hll_sketch_agg(value, lg_config_k).alias("_sketch"))
    )
    merged = per_bucket.groupBy(*keys).agg(
        F.sum("_rows").cast("bigint").alias("_rows"), F.hll_union_agg("_sketch").alias("_sketch")
    )
    return merged.select(*keys, "_rows", F.hll_sketch_estimate("_sketch").cast("bigint").alias("_estimate"))


def response_size_quantiles(requests: DataFrame) -> DataFrame:
    """Exact request count and approximate median, 95th and 99th percentile of size per status class."""
    classed = requests.select(status_class(F.col("status")).alias("status_class"), "response_size")
    q = grouped_quantiles(classed, ["status_class"], "response_size", [0.5, 0.95, 0.99])
    return q.select(
        "status_class",
        F.col("_rows").alias("requests"),
        F.col("_q0").alias("p50"),
        F.col("_q1").alias("p95"),
        F.col("_q2").alias("p99"),
    )
