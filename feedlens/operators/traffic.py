"""Traffic over event time: per minute, hour and day series, error spikes and late arrivals.

All inputs are timed requests (``parse_access_time``). Days, hours and minutes are UTC whatever the
session time zone. Series are keyed by time bucket, so their size follows the time span of the
log, not its volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.timeparts import MICROS_PER_SECOND, utc_day, utc_floor
from feedlens.operators.access import error_pct, is_error
from feedlens.operators.sketches import grouped_distinct_estimate
from feedlens.sources.storage import materialize


def _timed(timed: DataFrame) -> DataFrame:
    return timed.where(F.col("event_ts").isNotNull())


def _volume(status: Column) -> list[Column]:
    return [F.count(F.lit(1)).alias("requests"), F.count_if(is_error(status)).alias("errors")]


def request_stats_by_day(timed: DataFrame) -> DataFrame:
    """Requests, errors and error percentage per UTC day of the event."""
    per = _timed(timed).groupBy(utc_day(F.col("event_ts")).alias("day")).agg(*_volume(F.col("status")))
    return per.select("day", "requests", "errors", error_pct(F.col("errors"), F.col("requests")).alias("error_pct"))


def requests_per_hour(timed: DataFrame) -> DataFrame:
    """Requests, errors and bytes per UTC hour with traffic (empty hours absent)."""
    return (
        _timed(timed)
        .groupBy(utc_floor(F.col("event_ts"), 3600).alias("hour"))
        .agg(*_volume(F.col("status")), F.sum("response_size").alias("bytes"))
    )


def hourly_traffic_forecast(timed: DataFrame, history_days: int = 28, hours: int = 168) -> DataFrame:
    """Expected requests in each of the ``hours`` that follow the last hour with traffic.

    An hour's estimate is the mean of the same hour of the day over the last ``history_days``, or since the log
    began if that is later; hours without traffic count as 0. No traffic gives no rows.
    """
    per_hour = materialize(requests_per_hour(timed).select(F.floor(F.unix_micros("hour") / (3600 * MICROS_PER_SECOND)).alias("h"), "requests"))
    span = per_hour.agg(F.min("h").alias("first"), F.max("h").alias("last")).where("last IS NOT NULL")
    span = span.select("last", F.greatest(F.col("first"), F.col("last") - (24 * history_days - 1)).alias("begin"))
    coming = span.withColumn("h", F.explode(F.sequence(F.col("last") + 1, F.col("last") + hours))).withColumn("of_day", F.col("h") % 24)
    recent = per_hour.join(F.broadcast(span), F.col("h") >= F.col("begin"))  # the span is one row
    totals = recent.groupBy((F.col("h") % 24).alias("of_day")).agg(F.sum("requests").alias("total"))
    # How many hours from ``begin`` to ``last`` are that hour of the day.
    days = F.floor((F.col("last") - F.col("of_day")) / 24) - F.floor((F.col("begin") - 1 - F.col("of_day")) / 24)
    estimate = F.when(days > 0, F.coalesce("total", F.lit(0)) / days).otherwise(F.lit(0.0))
    rows = coming.join(totals, "of_day", "left")
    return rows.select(F.timestamp_seconds(F.col("h") * 3600).alias("hour"), estimate.alias("requests_est"))


def error_rate_per_minute(timed: DataFrame) -> DataFrame:
    """Requests, errors, server errors (5xx) and error percentage per UTC minute with traffic."""
    s = F.col("status")
    per = (
        _timed(timed)
        .groupBy(utc_floor(F.col("event_ts"), 60).alias("minute"))
        .agg(*_volume(s), F.count_if((s >= 500) & (s <= 599)).alias("server_errors"))
    )
    return per.select(
        "minute", "requests", "errors", "server_errors", error_pct(F.col("errors"), F.col("requests")).alias("error_pct")
    )


def error_spike_minutes(timed: DataFrame, window_minutes: int = 60, min_errors: int = 10, sigmas: float = 3.0) -> DataFrame:
    """Minutes whose 5xx count jumps above the mean + 3 standard deviations of the previous hour.

    Over the minute series from the first to the last minute with traffic, empty minutes counting
    0, a minute m is flagged when it has at least ``min_errors`` server errors, ``window_minutes``
    earlier minutes in range, and more than ``baseline_mean + sigmas * baseline_sd`` (population
    statistics over m-60 .. m-1).

    Rather than a window over one global ordering (one task), each minute with server errors sends
    its count to the ``window_minutes`` minutes that follow it, and the sums and sums of squares are
    aggregated per target minute; empty minutes add nothing, so they need not be materialised.
    Counts are integers, so the variance is computed exactly as (n*ss - s^2) / n^2. The minute
    series (one row per minute with traffic) is checkpointed, so the log is parsed once for its
    three uses.
    """
    per_minute = materialize(error_rate_per_minute(timed).select("minute", "server_errors"))
    first = per_minute.select(F.min("minute")).scalar()
    step = F.lit(60 * MICROS_PER_SECOND).cast("bigint")
    spread = per_minute.where(F.col("server_errors") > 0).select(
        F.explode(F.sequence(F.lit(1), F.lit(window_minutes))).alias("_k"), "minute", "server_errors"
    )
    baseline = spread.groupBy(
        F.timestamp_micros(F.unix_micros("minute") + F.col("_k").cast("bigint") * step).alias("_target")
    ).agg(
        F.sum("server_errors").alias("_s"),
        F.sum(F.col("server_errors") * F.col("server_errors")).alias("_ss"),
    )
    earliest = F.timestamp_micros(F.unix_micros(first) + F.lit(window_minutes).cast("bigint") * step)
    candidates = per_minute.where((F.col("server_errors") >= min_errors) & (F.col("minute") >= earliest))
    joined = candidates.join(baseline, candidates["minute"] == baseline["_target"], "left")
    n = F.lit(window_minutes).cast("bigint")
    s = F.coalesce(F.col("_s"), F.lit(0).cast("bigint"))
    ss = F.coalesce(F.col("_ss"), F.lit(0).cast("bigint"))
    mean = s / n
    sd = F.sqrt(F.greatest(F.lit(0).cast("bigint"), n * ss - s * s) / (n * n))
    out = joined.select("minute", "server_errors", mean.alias("baseline_mean"), sd.alias("baseline_sd"))
    return out.where(F.col("server_errors") > F.col("baseline_mean") + sigmas * F.col("baseline_sd"))


def late_arrivals(timed_with_ingest: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Per UTC event day: rows, rows stored more than ``threshold_seconds`` after the event, largest delay.

    Needs ``event_ts`` and ``ingest_ts``. The delay is compared in microseconds; ``max_delay_s`` is
    rounded down to whole seconds and is negative when a server clock ran ahead.
    """
    delay = F.unix_micros("ingest_ts") - F.unix_micros("event_ts")
    rows = _timed(timed_with_ingest)
    agg = rows.groupBy(utc_day(F.col("event_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > F.lit(threshold_seconds * MICROS_PER_SECOND)).alias("late"),
        F.max(delay).alias("_max"),
    )
    return agg.select(
        "day", "rows", "late", F.floor(F.col("_max") / F.lit(MICROS_PER_SECOND)).cast("bigint").alias("max_delay_s")
    )


def distinct_clients_per_day(timed: DataFrame) -> DataFrame:
    """Exact distinct addresses and requests per UTC day."""
    return (
        _timed(timed)
        .groupBy(utc_day(F.col("event_ts")).alias("day"))
        .agg(F.count_distinct("ip").alias("clients"), F.count(F.lit(1)).alias("requests"))
    )


def approx_distinct_clients_per_day(timed: DataFrame) -> DataFrame:
    """Exact requests and a HyperLogLog estimate of distinct addresses per UTC day.

    Each day keeps fixed-size sketches merged in two levels (see ``feedlens.operators.sketches``),
    so the cost does not grow with the number of addresses; the estimate is repeatable.
    """
    days = _timed(timed).select(utc_day(F.col("event_ts")).alias("day"), "ip")
    est = grouped_distinct_estimate(days, ["day"], "ip")
    return est.select("day", F.col("_rows").alias("requests"), F.col("_estimate").alias("clients_est"))


def new_clients_per_day(timed: DataFrame) -> DataFrame:
    """Addresses seen for the first time on each UTC day (first = day of the smallest event time)."""
    first_seen = _timed(timed).groupBy("ip").agg(F.min("event_ts").alias("_first"))
    return first_seen.groupBy(utc_day(F.col("_first")).alias("day")).agg(F.count(F.lit(1)).alias("new_clients"))
