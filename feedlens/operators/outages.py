"""Outages of edge servers: stretches of time in which many requests failed on the server's side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.access_fields import edge_server
from feedlens.functions.timeparts import utc_floor

#: Length of a window, and the furthest apart that failing windows of one outage start, in seconds.
WINDOW, REACH = 600, 1800
#: Least number and percentage of failed requests in a failing window.
MIN_ERRORS, MIN_PERCENT = 3, 20


def window_counts(timed: DataFrame) -> DataFrame:
    """Requests per server and ten-minute window: one row for each client that met a server error, one for all other requests.

    Columns: server, window, client (NULL in the latter), requests and errors.
    """
    failed = F.col("status").between(500, 599)
    return (
        timed.where("event_ts IS NOT NULL")
        .groupBy(edge_server(F.col("file_name")).alias("server"), utc_floor(F.col("event_ts"), WINDOW).alias("window"), F.when(failed, F.col("ip")).alias("client"))
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if(failed).alias("errors"))
    )


def outages(counts: DataFrame) -> DataFrame:
    """Outages out of ``window_counts``: server, outage_start, outage_end, requests, errors and clients (those who met an error).

    An outage lasts from its first failing window to its last; between them, failing windows start at most ``REACH`` apart.
    A window fails with ``MIN_ERRORS`` errors or more that are at least ``MIN_PERCENT`` of its requests.
    """
    seconds = lambda ts: F.unix_seconds(ts)
    windows = counts.groupBy("server", "window").agg(F.sum("requests").alias("requests"), F.sum("errors").alias("errors"))
    fails = (F.col("errors") >= MIN_ERRORS) & (F.col("errors") * 100 >= F.col("requests") * MIN_PERCENT)
    order = Window.partitionBy("server").orderBy("window")
    until_now, from_now = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(0, Window.unboundedFollowing)
    windows = windows.withColumn("failing", F.when(fails, F.col("window")))
    windows = windows.withColumns({
        "earlier": F.max("failing").over(order.rowsBetween(Window.unboundedPreceding, -1)),
        "last": F.max("failing").over(until_now), "next": F.min("failing").over(from_now),
    })

    def apart(one: Column, other: Column) -> Column:
        return F.coalesce(seconds(other) - seconds(one) > REACH, F.lit(True))

    begun = F.when(F.col("failing").isNotNull() & apart(F.col("earlier"), F.col("failing")), F.col("failing"))
    inside = windows.withColumn("outage_start", F.max(begun).over(until_now)).where(~apart(F.col("last"), F.col("next")))
    inside = inside.select(F.col("server").alias("_server"), F.col("window").alias("_window"), "outage_start", "failing")
    joined = counts.join(inside, F.col("server").eqNullSafe(F.col("_server")) & (F.col("window") == F.col("_window")))
    per_client = joined.groupBy("server", "outage_start", "client").agg(
        F.max("failing").alias("last"), F.sum("requests").alias("requests"), F.sum("errors").alias("errors")
    )
    return per_client.groupBy("server", "outage_start").agg(
        F.timestamp_seconds(seconds(F.max("last")) + WINDOW).alias("outage_end"),
        F.sum("requests").alias("requests"), F.sum("errors").alias("errors"), F.count("client").alias("clients"),
    )
