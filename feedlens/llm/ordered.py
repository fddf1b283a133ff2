"""Running totals over a distributed order, without gathering a key's rows in one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.sources.storage import fresh_output_dir, write_table


def in_runs(rows: DataFrame, keys: list[str], order: list[Column], label: str) -> DataFrame:
    """``rows`` range-partitioned by (keys, order) and stored, with the partition's number as ``_run``.

    Runs follow one another in that order, and Spark picks their bounds so that they have about the
    same number of rows: a key with a third of all rows spans a third of the runs. Storing the
    table fixes the runs, so a lost executor can't deal them differently.
    """
    dealt = rows.repartitionByRange(*[F.col(k).asc_nulls_first() for k in keys], *order)
    return write_table(dealt.withColumn("_run", F.spark_partition_id()), fresh_output_dir(rows.sparkSession, label))


def same(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Equality of ``keys`` on both sides, NULL being equal to NULL."""
    return reduce(Column.__and__, [left[k].eqNullSafe(right[k]) for k in keys])


def running_totals(rows: DataFrame, keys: list[str], order: list[Column], sums: dict[str, Column]) -> DataFrame:
    """Add the total of each of ``sums`` over a row and all rows of the same keys before it in ``order``.

    Each run is summed on its own; the totals of earlier runs, one row per key and run, are added.
    ``order`` should have no ties, else tied rows are counted one by one in any order. No rows give
    no rows; NULL values count as nothing.
    """
    named = rows.withColumns({f"_{name}": F.coalesce(value, F.lit(0)) for name, value in sums.items()})
    stored = in_runs(named, keys, order, "running-totals")
    runs = stored.groupBy(*keys, "_run").agg(*[F.sum(f"_{name}").alias(f"_{name}") for name in sums])
    before = Window.partitionBy(*keys).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.select(*keys, "_run", *[F.coalesce(F.sum(f"_{n}").over(before), F.lit(0)).alias(f"_{n}_before") for n in sums])
    inside = Window.partitionBy(*keys, "_run").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    totals = stored.withColumns({name: F.sum(f"_{name}").over(inside) for name in sums})
    joined = totals.join(offsets, same(totals, offsets, [*keys, "_run"]))
    return joined.select(*[totals[c] for c in rows.columns], *[(totals[n] + offsets[f"_{n}_before"]).alias(n) for n in sums])
