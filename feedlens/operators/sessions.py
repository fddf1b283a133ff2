"""Client sessions (visits split by inactivity gaps) and page-to-page transitions.

A plain ``Window.partitionBy('ip')`` would sort all requests of one address in one task, and a
monitoring address can send a tenth (or a third) of all lines. Timelines are cut into slices as long
as the gap instead. Two requests of a slice are less than the gap apart, so they belong to one session,
and only slices have to be told apart: a slice starts a session when it begins more than the gap after
the end of the one before. An address has few slices, however many requests it sends.

Transitions additionally order requests that share an instant by file name, line number and
path; that window is partitioned by (ip, event time), i.e. one second of one address, and holds
distinct records only (repeated deliveries of a record collapse into a count first).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.timeparts import MICROS_PER_SECOND
from feedlens.operators.access import is_error, resource_path
from feedlens.sources.storage import materialize

TIE_ORDER = ["file_name", "line_no", "path"]


def _micros(col: str) -> Column:
    return F.unix_micros(F.col(col))


def sliced_requests(timed: DataFrame, gap_seconds: int) -> DataFrame:
    """Timed requests with their path and slice."""
    length = F.lit(max(gap_seconds * MICROS_PER_SECOND, 1))
    return timed.where(F.col("event_ts").isNotNull()).select(
        "ip", F.floor(_micros("event_ts") / length).alias("slice"), "event_ts", "file_name", "line_no", "resource", "status",
        resource_path(F.col("resource")).alias("path"),
    )


def with_session(slices: DataFrame, gap_seconds: int) -> DataFrame:
    """Add ``session_start`` to ``slices`` (ip, slice, begin, end), one row per address and slice."""
    timeline = Window.partitionBy("ip").orderBy("slice")
    previous = F.lag("end").over(timeline)
    starts = previous.isNull() | (_micros("begin") - F.unix_micros(previous) > gap_seconds * MICROS_PER_SECOND)
    flagged = slices.withColumn("_begun", F.when(starts, F.col("begin")))
    return flagged.withColumn("session_start", F.max("_begun").over(timeline.rowsBetween(Window.unboundedPreceding, Window.currentRow))).drop("_begun")


def sessionize_clients(timed: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """One row per client visit: requests of an address separated by at most ``gap_seconds``.

    A new session starts at an address's first request and whenever a request comes more than
    the gap after the previous one (exactly the gap continues it). Reports first and last event
    time, requests, distinct resources and errors. Needs timed requests (``event_ts``).

    Requests are reduced to one row per (ip, slice, resource), checkpointed, so the log is parsed once.
    """
    per_resource = materialize(
        sliced_requests(timed, gap_seconds)
        .groupBy("ip", "slice", "resource")
        .agg(F.min("event_ts").alias("begin"), F.max("event_ts").alias("end"), F.count(F.lit(1)).alias("n"), F.count_if(is_error(F.col("status"))).alias("e"))
    )
    slices = per_resource.groupBy("ip", "slice").agg(F.min("begin").alias("begin"), F.max("end").alias("end"))
    starts = with_session(slices, gap_seconds).select("ip", "slice", "session_start")
    per_session_resource = (
        per_resource.join(starts, ["ip", "slice"])
        .groupBy("ip", "session_start", "resource")
        .agg(F.max("end").alias("end"), F.sum("n").alias("n"), F.sum("e").alias("e"))
    )
    return per_session_resource.groupBy("ip", "session_start").agg(
        F.max("end").alias("session_end"),
        F.sum("n").cast("bigint").alias("requests"),
        F.count(F.lit(1)).alias("resources"),
        F.sum("e").cast("bigint").alias("errors"),
    )


def resource_transitions(timed: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Counts of consecutive (path, next path) pairs within client sessions.

    ``path`` is the resource before its first '?'. Requests in a session are ordered by event
    time, file name, line number and path; each request after the first gives one pair (self pairs
    and repeated records included). ``sessions`` counts distinct sessions holding the pair.

    Pairs come from three places: requests of one instant, the instants of one slice, and the last and first
    instant of two slices of a session. The first are aggregated per instant in one pass and checkpointed.
    """
    # Copies of a record are identical, so they collapse into one row with a multiplicity ``_k``:
    # consecutive copies form (path, path) pairs, k - 1 of them, and only distinct records are
    # ordered, so a record delivered a million times never lands in one window.
    instant = ["ip", "slice", "event_ts"]
    records = sliced_requests(timed, gap_seconds).groupBy(*instant, *TIE_ORDER).agg(F.count(F.lit(1)).alias("_k"))
    w = Window.partitionBy(*instant).orderBy(*TIE_ORDER)
    steps = records.select(*instant, F.struct(*TIE_ORDER).alias("_o"), "_k", F.lag("path").over(w).alias("_before"), "path")
    one = F.lit(1).cast("bigint")
    pairs = F.array(
        F.struct(F.col("_before").alias("from_path"), F.col("path").alias("to_path"), one.alias("_n")),
        F.struct(F.col("path").alias("from_path"), F.col("path").alias("to_path"), (F.col("_k") - 1).alias("_n")),
    )
    within = materialize(
        steps.select(*instant, "_o", F.inline(pairs))
        .where("_n > 0")
        .groupBy(*instant, "from_path", "to_path")
        .agg(F.sum("_n").alias("_n"), F.min("_o").alias("_first"), F.max("_o").alias("_last"))
    )
    instants = within.groupBy(*instant).agg(F.min("_first").getField("path").alias("_head"), F.max("_last").getField("path").alias("_tail"))
    slices = instants.groupBy("ip", "slice").agg(
        F.min("event_ts").alias("begin"), F.max("event_ts").alias("end"), F.min_by("_head", "event_ts").alias("_head"), F.max_by("_tail", "event_ts").alias("_tail")
    )
    placed = with_session(slices, gap_seconds).withColumn("_before", F.lag("_tail").over(Window.partitionBy("ip").orderBy("slice")))
    # A slice that doesn't start a session follows on from the one before.
    across = placed.where(F.col("session_start") < F.col("begin")).select("ip", "session_start", F.col("_before").alias("from_path"), F.col("_head").alias("to_path"), one.alias("_n"))
    inside = instants.select("ip", "slice", F.lag("_tail").over(Window.partitionBy("ip", "slice").orderBy("event_ts")).alias("from_path"), F.col("_head").alias("to_path"), one.alias("_n"))
    same_slice = inside.unionByName(within.select("ip", "slice", "from_path", "to_path", "_n")).where(F.col("from_path").isNotNull())
    same_slice = same_slice.join(placed.select("ip", "slice", "session_start"), ["ip", "slice"]).drop("slice")
    per_session = same_slice.unionByName(across).groupBy("from_path", "to_path", "ip", "session_start").agg(F.sum("_n").alias("_n"))
    return per_session.groupBy("from_path", "to_path").agg(
        F.sum("_n").cast("bigint").alias("transitions"), F.count(F.lit(1)).alias("sessions")
    )


def reaches_goal(path: Column, goals: tuple[str, ...]) -> Column:
    """Whether a path is one of the goal paths or lies below one ('/checkout' matches '/checkout/pay')."""
    hit = F.lit(False)
    for goal in goals:
        hit = hit | (path == F.lit(goal)) | path.startswith(goal.rstrip("/") + "/")
    return hit


def session_conversion(
    timed: DataFrame,
    goals: tuple[str, ...] = ("/checkout", "/orders"),
    gap_seconds: int = 1800,
) -> DataFrame:
    """Per entry path, how many sessions reach a goal path (checkout or orders by default).

    A session's entry path is the path of its first request (by event time, file name, line number,
    path); it converts when any of its requests is a goal path. Requests are reduced to one row per
    (ip, slice) before they are moved, keeping the slice's first path and whether it hit a goal.
    """
    slices = sliced_requests(timed, gap_seconds).groupBy("ip", "slice").agg(
        F.min("event_ts").alias("begin"),
        F.max("event_ts").alias("end"),
        F.min(F.struct("event_ts", *TIE_ORDER)).getField("path").alias("_path"),
        F.max(reaches_goal(F.col("path"), goals)).alias("_goal"),
    )
    per_session = with_session(slices, gap_seconds).groupBy("ip", "session_start").agg(
        F.min_by("_path", "slice").alias("entry_path"), F.max("_goal").alias("_converted")
    )
    per_entry = per_session.groupBy("entry_path").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if("_converted").alias("converted")
    )
    return per_entry.select(
        "entry_path", "sessions", "converted", (F.col("converted") / F.col("sessions") * 100).alias("conversion_pct")
    )
