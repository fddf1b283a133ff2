"""Table folders laid out so that looking up one client, or a stretch of time, reads few of their files."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows, about, whose clients and times set the bounds between files. All rows are stored.
SAMPLED = 1_000_000


def bounds(rows: DataFrame, side: int) -> list[tuple[str, list]]:
    """Up to ``side`` ranges of ``ip`` with about equally many rows: each one's first address, and the first times of its ranges of ``event_ts``.

    ``rows`` are a sample of bounded size, so that putting it in order takes one task.
    """
    by_ip = rows.withColumn("range", F.ntile(side).over(Window.orderBy("ip")))
    by_ip = by_ip.withColumn("range", F.min("range").over(Window.partitionBy("ip")))
    by_time = by_ip.withColumn("part", F.ntile(side).over(Window.partitionBy("range").orderBy(F.col("event_ts").asc_nulls_first())))
    parts = by_time.groupBy("range", "part").agg(F.min("ip").alias("ip"), F.min(F.unix_micros("event_ts")).alias("time"))
    grouped = parts.groupBy("range").agg(F.min("ip").alias("ip"), F.sort_array(F.collect_set("time")).alias("times")).orderBy("ip")
    return [(row["ip"], row["times"]) for row in grouped.collect()]


def _place(firsts: Column, value: Column) -> Column:
    """Number of the last range that begins at or before ``value``, from 0 on; NULL and smaller values are in the first."""
    return F.greatest(F.size(F.filter(firsts, lambda first: first <= value)) - 1, F.lit(0))


def store_for_lookups(rows: DataFrame, path: str, files: int = 64) -> None:
    """Write ``rows`` (with ``ip`` and ``event_ts``) to the new folder ``path`` as at most ``files`` Parquet files.

    Files form a grid: ranges of addresses, each cut into ranges of time. Readers that know the least and greatest value in each
    file skip all but about a row or a column of it. Within a file, rows are sorted by address, so that parts of it can be skipped too.
    """
    side = max(isqrt(files), 1)
    total = rows.count()
    sample = rows.select("ip", "event_ts")
    ranges = bounds(sample.sample(SAMPLED / total, seed=1) if total > SAMPLED else sample, side)
    cell = F.lit(0)
    if ranges:
        ips = F.array(*[F.lit(ip) for ip, _ in ranges])
        times = F.array(*[F.array(*[F.lit(t) for t in starts]).cast("array<bigint>") for _, starts in ranges])
        row = _place(ips, F.col("ip"))
        cell = row * side + _place(F.get(times, row), F.unix_micros("event_ts"))
    dealt = rows.repartitionById(side * side, cell.cast("int"))
    dealt.sortWithinPartitions("ip", "event_ts").write.mode("errorifexists").parquet(path)


def file_ranges(stored: DataFrame) -> DataFrame:
    """Per file of a stored table: file, rows, min_ip, max_ip, min_ts and max_ts."""
    return stored.groupBy(F.col("_metadata.file_name").alias("file")).agg(
        F.count(F.lit(1)).alias("rows"), F.min("ip").alias("min_ip"), F.max("ip").alias("max_ip"), F.min("event_ts").alias("min_ts"), F.max("event_ts").alias("max_ts")
    )
