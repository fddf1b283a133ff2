"""Per-address views: activity profiles, analyst labels and labelled traffic shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.timeparts import MICROS_PER_SECOND, utc_day
from feedlens.operators.access import error_pct, is_error, resource_path
from feedlens.sources.storage import materialize


def client_activity(timed: DataFrame) -> DataFrame:
    """One profile per exact address: volume, errors, distinct resources, bytes, first and last seen.

    Over all timed requests; first/last seen ignore NULL event times.
    """
    agg = timed.groupBy("ip").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(is_error(F.col("status"))).alias("errors"),
        F.count_distinct("resource").alias("resources"),
        F.sum("response_size").alias("bytes"),
        F.min("event_ts").alias("first_seen"),
        F.max("event_ts").alias("last_seen"),
    )
    return agg.select(
        "ip",
        "requests",
        "errors",
        error_pct(F.col("errors"), F.col("requests")).alias("error_pct"),
        "resources",
        "bytes",
        "first_seen",
        "last_seen",
    )


def latest_client_labels(labels: DataFrame) -> DataFrame:
    """The current verdict per address, with how many labels it has and whether they conflict.

    The verdict is the label of the latest ``labeled_at``; at equal times 'bot' wins over 'human',
    then the smaller non-null source, NULL last. One ``min`` over a struct whose field order encodes
    that preference picks it in a single partial-aggregated pass.
    """
    preference = F.struct(
        (-F.unix_micros("labeled_at")).alias("newest_first"),
        F.when(F.col("label") == "bot", 0).otherwise(1).alias("bot_first"),
        F.col("source").isNull().alias("null_source_last"),
        F.col("source").alias("source"),
        F.col("label").alias("label"),
        F.col("labeled_at").alias("labeled_at"),
    )
    agg = labels.groupBy("ip").agg(
        F.min(preference).alias("_pick"),
        F.count(F.lit(1)).alias("labels"),
        (F.max(F.col("label") == "bot") & F.max(F.col("label") == "human")).alias("conflicting"),
    )
    return agg.select(
        "ip",
        F.col("_pick.label").alias("label"),
        F.col("_pick.source").alias("source"),
        F.col("_pick.labeled_at").alias("labeled_at"),
        "labels",
        F.coalesce(F.col("conflicting"), F.lit(False)).alias("conflicting"),
    )


def bot_traffic_share(timed: DataFrame, labels: DataFrame) -> DataFrame:
    """Per UTC day, requests from addresses whose latest label is bot, human, or that have none.

    Requests are first counted per (day, address), so a busy address becomes one row per day before
    it meets the label table; the join is then between two aggregated tables and AQE picks a
    broadcast only when the measured label side is small.
    """
    per_ip_day = (
        timed.where(F.col("event_ts").isNotNull())
        .groupBy(utc_day(F.col("event_ts")).alias("day"), "ip")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    latest = latest_client_labels(labels).select("ip", "label")
    joined = per_ip_day.join(latest, "ip", "left")
    n = F.col("_n")
    agg = joined.groupBy("day").agg(
        F.sum(F.when(F.col("label") == "bot", n).otherwise(0)).alias("bot_requests"),
        F.sum(F.when(F.col("label") == "human", n).otherwise(0)).alias("human_requests"),
        F.sum(F.when(F.col("label").isin("bot", "human"), 0).otherwise(n)).alias("unlabeled_requests"),
        F.sum(n).alias("_all"),
    )
    return agg.select(
        "day",
        F.col("bot_requests").cast("bigint"),
        F.col("human_requests").cast("bigint"),
        F.col("unlabeled_requests").cast("bigint"),
        (F.col("bot_requests") / F.col("_all") * 100).alias("bot_pct"),
    )


def bot_paths(requests: DataFrame, labels: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` paths (resource before '?') most requested by addresses whose latest label is bot.

    Requests are counted per (address, path) before meeting the label table, so a busy crawler
    becomes one row per path; ``clients`` is the number of labelled-bot addresses asking for it.
    """
    per = requests.groupBy("ip", resource_path(F.col("resource")).alias("path")).agg(F.count(F.lit(1)).alias("_n"))
    bots = latest_client_labels(labels).where(F.col("label") == "bot").select("ip")
    counts = per.join(bots, "ip", "left_semi").groupBy("path").agg(
        F.sum("_n").cast("bigint").alias("requests"), F.count(F.lit(1)).alias("clients")
    )
    return counts.orderBy(F.desc("requests"), F.asc("path")).limit(n)


def client_error_bursts(timed: DataFrame, span_seconds: int = 600) -> DataFrame:
    """The most failed requests each address made within any ``span_seconds``, when, and over how many resources.

    Timelines are cut into slices of one span. A burst ends in the slice it begins in or in the next, so every
    instant is counted in its own slice and as the tail of the slice before: a window never holds more than two
    spans of an address, however busy it is. Of equal bursts the earliest counts.
    """
    span = F.lit(span_seconds * MICROS_PER_SECOND)
    errors = timed.where(is_error(F.col("status")) & F.col("event_ts").isNotNull()).select("ip", "resource", F.unix_micros("event_ts").alias("at"))
    errors = materialize(errors.groupBy("ip", "at", "resource").agg(F.count(F.lit(1)).alias("n")).withColumn("slice", F.floor(F.col("at") / span)))
    instants = errors.groupBy("ip", "slice", "at").agg(F.sum("n").alias("n"))
    placed = instants.withColumn("own", F.explode(F.array(F.lit(True), F.lit(False))))
    placed = placed.withColumn("slice", F.when(F.col("own"), F.col("slice")).otherwise(F.col("slice") - 1))
    ahead = Window.partitionBy("ip", "slice").orderBy("at").rangeBetween(Window.currentRow, span_seconds * MICROS_PER_SECOND - 1)
    bursts = placed.withColumn("size", F.sum("n").over(ahead)).where("own")
    peaks = bursts.groupBy("ip").agg(F.sum("n").alias("errors"), F.max(F.struct("size", (-F.col("at")).alias("before"))).alias("top"))
    peaks = materialize(peaks.select("ip", "errors", F.col("top.size").alias("peak"), (-F.col("top.before")).alias("start")))
    reach = peaks.select("ip", "start", F.explode(F.array(F.floor(F.col("start") / span), F.floor(F.col("start") / span) + 1)).alias("slice"))
    inside = errors.join(reach, ["ip", "slice"]).where((F.col("at") >= F.col("start")) & (F.col("at") < F.col("start") + span))
    resources = inside.groupBy("ip").agg(F.count_distinct("resource").alias("resources"))
    return peaks.join(resources, "ip").select("ip", "errors", "peak", F.timestamp_micros("start").alias("burst_start"), "resources")
