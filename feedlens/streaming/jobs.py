"""Streaming jobs over arriving sales lines and access-log lines.

Each ``*_stream`` function builds the streaming query on a source folder and writes it to
``out`` with its checkpoint in ``checkpoint``; running it again with the same two paths resumes
where it stopped, so every input row counts exactly once. Each ``stream_*`` job runs the query
over a folder of delivered tables until all available files are consumed and returns the result
table as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions.timeparts import utc_floor
from feedlens.operators import access as access_ops
from feedlens.operators import sales as sales_ops
from feedlens.operators import sales_quality
from feedlens.operators.outages import outages, window_counts
from feedlens.sources.storage import fresh_output_dir, materialize
from feedlens.streaming.io import AppendTable, ResultTable, read_file_sink, run_to_completion, stream_table, stream_text_lines

SALES_FEED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)
ACCESS_FEED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("ingest_ts", T.TimestampType()),
    ]
)

CITY_TOTALS = T.StructType([T.StructField("city", T.StringType()), T.StructField("total", T.DoubleType())])
CITY_YEAR_TOTALS = T.StructType(
    [T.StructField("city", T.StringType()), T.StructField("year", T.StringType()), T.StructField("total", T.DoubleType())]
)
REJECTS = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
STATS = T.StructType(
    [
        T.StructField("total_requests", T.LongType()),
        T.StructField("total_errors", T.LongType()),
        T.StructField("error_pct", T.DoubleType()),
    ]
)
STATUS_COUNTS = T.StructType([T.StructField("status", T.IntegerType()), T.StructField("requests", T.LongType())])
RESOURCE_COUNTS = T.StructType([T.StructField("resource", T.StringType()), T.StructField("requests", T.LongType())])
INGESTED = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("ip", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("resource", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("response_size", T.LongType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("ingest_ts", T.TimestampType()),
    ]
)
HOURLY = T.StructType(
    [
        T.StructField("hour", T.TimestampType()),
        T.StructField("requests", T.LongType()),
        T.StructField("errors", T.LongType()),
        T.StructField("bytes", T.LongType()),
    ]
)
ERROR_WINDOWS = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("requests", T.LongType()),
        T.StructField("errors", T.LongType()),
        T.StructField("error_pct", T.DoubleType()),
    ]
)
OUTAGES = T.StructType(
    [
        T.StructField("server", T.StringType()),
        T.StructField("outage_start", T.TimestampType()),
        T.StructField("outage_end", T.TimestampType()),
        T.StructField("requests", T.LongType()),
        T.StructField("errors", T.LongType()),
        T.StructField("clients", T.LongType()),
    ]
)
SESSIONS = T.StructType(
    [
        T.StructField("ip", T.StringType()),
        T.StructField("session_start", T.TimestampType()),
        T.StructField("session_end", T.TimestampType()),
        T.StructField("requests", T.LongType()),
        T.StructField("errors", T.LongType()),
    ]
)


def _sales(spark: SparkSession, source: str, glob: str, max_files: int | None) -> DataFrame:
    return stream_table(spark, source, SALES_FEED_SCHEMA, glob, max_files)


def _access(spark: SparkSession, source: str, glob: str, max_files: int | None) -> DataFrame:
    return stream_table(spark, source, ACCESS_FEED_SCHEMA, glob, max_files)


def _paths(spark: SparkSession, label: str, out: str | None, checkpoint: str | None) -> tuple[str, str]:
    base = None if out and checkpoint else fresh_output_dir(spark, label)
    return out or f"{base}/table", checkpoint or f"{base}/checkpoint"


# --- sales ---------------------------------------------------------------------------------------


def sales_city_totals_stream(spark, source, out, checkpoint, glob="*.parquet", max_files=None) -> None:
    """Running total per city (state: one row per city), stored as a result table."""
    totals = sales_ops.sales_by_city(sales_ops.parse_sales(_sales(spark, source, glob, max_files)))
    sink = ResultTable(out)
    run_to_completion(totals.writeStream.outputMode("complete").foreachBatch(sink.write_batch), checkpoint)


def sales_text_city_totals_stream(spark, landing, out, checkpoint, glob="*", max_files=None) -> None:
    """Running total per city over raw sales text files as they land in ``landing``."""
    totals = sales_ops.sales_by_city(sales_ops.parse_sales(stream_text_lines(spark, landing, glob, max_files)))
    sink = ResultTable(out)
    run_to_completion(totals.writeStream.outputMode("complete").foreachBatch(sink.write_batch), checkpoint)


def sales_city_year_totals_stream(spark, source, out, checkpoint, glob="*.parquet", max_files=None) -> None:
    """Running total per (city, year) for lines with a usable year."""
    totals = sales_ops.city_year_totals(sales_ops.parse_sales(_sales(spark, source, glob, max_files)))
    sink = ResultTable(out)
    run_to_completion(totals.writeStream.outputMode("complete").foreachBatch(sink.write_batch), checkpoint)


def sales_rejects_stream(spark, source, out, checkpoint, glob="*.parquet", max_files=None) -> None:
    """Stateless quarantine of non-clean sales lines, appended exactly once to a Parquet sink."""
    rejects = sales_quality.sales_rejects(_sales(spark, source, glob, max_files))
    run_to_completion(rejects.writeStream.outputMode("append").format("parquet").option("path", out), checkpoint)


def stream_sales_city_totals(spark: SparkSession, folder: str, out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    out, checkpoint = _paths(spark, "stream_city_totals", out, checkpoint)
    sales_city_totals_stream(spark, folder, out, checkpoint, glob="sales_feed.parquet")
    return ResultTable(out).read(spark, CITY_TOTALS)


def stream_sales_city_year_totals(spark: SparkSession, folder: str, out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    out, checkpoint = _paths(spark, "stream_city_year_totals", out, checkpoint)
    sales_city_year_totals_stream(spark, folder, out, checkpoint, glob="sales_feed.parquet")
    return ResultTable(out).read(spark, CITY_YEAR_TOTALS)


def stream_sales_rejects(spark: SparkSession, folder: str, out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    out, checkpoint = _paths(spark, "stream_sales_rejects", out, checkpoint)
    sales_rejects_stream(spark, folder, out, checkpoint, glob="sales_feed.parquet")
    return read_file_sink(spark, out, REJECTS)


# --- access log ----------------------------------------------------------------------------------


def _with_pct(df: DataFrame) -> DataFrame:
    pct = F.coalesce(access_ops.error_pct(F.col("total_errors"), F.col("total_requests")), F.lit(0.0))
    return df.select("total_requests", "total_errors", pct.alias("error_pct"))


def request_stats_stream(spark, source, out, checkpoint, glob="*.parquet", max_files=None) -> None:
    """Running request and error counts (one global aggregate), stored with the error percentage."""
    requests = access_ops.parse_access_log(_access(spark, source, glob, max_files))
    counts = requests.agg(
        F.count(F.lit(1)).alias("total_requests"), F.count_if(access_ops.is_error(F.col("status"))).alias("total_errors")
    )
    sink = ResultTable(out, finish=_with_pct)
    run_to_completion(counts.writeStream.outputMode("complete").foreachBatch(sink.write_batch), checkpoint)


def status_counts_stream(spark, source, out, checkpoint, glob="*.parquet", max_files=None) -> None:
    """Running requests per status code."""
    requests = access_ops.parse_access_log(_access(spark, source, glob, max_files))
    counts = requests.groupBy("status").agg(F.count(F.lit(1)).alias("requests"))
    sink = ResultTable(out)
    run_to_completion(counts.writeStream.outputMode("complete").foreachBatch(sink.write_batch), checkpoint)


def top_resources_stream(spark, source, out, checkpoint, n: int = 5, glob="*.parquet", max_files=None) -> None:
    """Complete per-resource counts kept as state; each trigger stores the current top ``n``."""
    requests = access_ops.parse_access_log(_access(spark, source, glob, max_files))
    counts = requests.groupBy("resource").agg(F.count(F.lit(1)).alias("requests"))
    sink = ResultTable(out, finish=lambda df: df.orderBy(F.desc("requests"), F.asc("resource")).limit(n))
    run_to_completion(counts.writeStream.outputMode("complete").foreachBatch(sink.write_batch), checkpoint)


def access_ingest_stream(spark, source, out, checkpoint, glob="*.parquet", max_files=None) -> None:
    """Typed requests appended once per (file_name, line_no), in whatever order files arrive.

    There is no watermark: a record is a copy only if the stored table has its position, however late it
    comes. Each batch looks only at stored rows of its own files.
    """
    timed = access_ops.parse_access_time(_access(spark, source, glob, max_files), keep=("ingest_ts",))
    sink = AppendTable(out, INGESTED, keys=["file_name", "line_no"], group="file_name")
    run_to_completion(timed.select(*INGESTED.fieldNames()).writeStream.outputMode("append").foreachBatch(sink.write_batch), checkpoint)


def hourly_traffic_stream(spark, source, out, checkpoint, glob="*.parquet", max_files=None) -> None:
    """Requests, errors and bytes per event-time hour, updated as late records arrive.

    No record is ever dropped for lateness: the state holds one small row per hour of history
    (about 8,800 a year), whatever the volume, so no watermark is needed to bound it. Update mode
    emits only the hours a trigger changed, and the result table merges them by hour.
    """
    timed = access_ops.parse_access_time(_access(spark, source, glob, max_files)).where(F.col("event_ts").isNotNull())
    hourly = timed.groupBy(utc_floor(F.col("event_ts"), 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(access_ops.is_error(F.col("status"))).alias("errors"),
        F.sum("response_size").alias("bytes"),
    )
    sink = ResultTable(out, keys=["hour"])
    run_to_completion(hourly.writeStream.outputMode("update").foreachBatch(sink.write_batch), checkpoint)


def server_outages_stream(spark, source, out, checkpoint, glob="*.parquet", max_files=None) -> None:
    """Outages of edge servers, listed from their first failing window on and extended while they last.

    Late records may begin, join or end outages at any time, so counts are kept per ten-minute window without a watermark: one
    row per server and window, and one per client that met an error there. Every trigger lists the outages anew.
    """
    counts = window_counts(access_ops.parse_access_time(_access(spark, source, glob, max_files)))
    sink = ResultTable(out, finish=lambda rows: outages(materialize(rows)))
    run_to_completion(counts.writeStream.outputMode("complete").foreachBatch(sink.write_batch), checkpoint)


def error_rate_windows_stream(
    spark, source, out, checkpoint, window: str = "5 minutes", lateness: str = "2 hours", glob="*.parquet", max_files=None
) -> None:
    """Error rate per event-time window, emitted once the watermark closes the window.

    Records arriving after the watermark (``lateness`` behind the newest event) are dropped, and each
    closed window is appended once to a Parquet sink.
    """
    timed = access_ops.parse_access_time(_access(spark, source, glob, max_files)).where(F.col("event_ts").isNotNull())
    windows = (
        timed.withWatermark("event_ts", lateness)
        .groupBy(F.window("event_ts", window))
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if(access_ops.is_error(F.col("status"))).alias("errors"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "requests",
            "errors",
            (F.col("errors") / F.col("requests") * 100).alias("error_pct"),
        )
    )
    run_to_completion(windows.writeStream.outputMode("append").format("parquet").option("path", out), checkpoint)


def client_sessions_stream(
    spark, source, out, checkpoint, gap_seconds: int = 1800, lateness: str = "48 hours", glob="*.parquet", max_files=None
) -> None:
    """Client sessions (``session_window`` with an inactivity gap), appended when the watermark closes them.

    ``session_window`` starts a new session when the next request comes exactly one gap later;
    the gap is widened by one microsecond so that, as in the batch sessions, exactly the gap
    continues a session. Session state is kept per address and merged as requests arrive, so a
    busy address holds one open session buffer, not its requests.
    """
    gap = f"{gap_seconds} seconds 1 microsecond"
    timed = access_ops.parse_access_time(_access(spark, source, glob, max_files)).where(F.col("event_ts").isNotNull())
    sessions = (
        timed.withWatermark("event_ts", lateness)
        .groupBy("ip", F.session_window("event_ts", gap))
        .agg(
            F.min("event_ts").alias("session_start"),
            F.max("event_ts").alias("session_end"),
            F.count(F.lit(1)).alias("requests"),
            F.count_if(access_ops.is_error(F.col("status"))).alias("errors"),
        )
        .select("ip", "session_start", "session_end", "requests", "errors")
    )
    run_to_completion(sessions.writeStream.outputMode("append").format("parquet").option("path", out), checkpoint)


def stream_request_stats(spark: SparkSession, folder: str, out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    out, checkpoint = _paths(spark, "stream_request_stats", out, checkpoint)
    request_stats_stream(spark, folder, out, checkpoint, glob="access_feed.parquet")
    table = ResultTable(out).read(spark, STATS)
    return table if table.take(1) else spark.createDataFrame([(0, 0, 0.0)], STATS)


def stream_status_counts(spark: SparkSession, folder: str, out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    out, checkpoint = _paths(spark, "stream_status_counts", out, checkpoint)
    status_counts_stream(spark, folder, out, checkpoint, glob="access_feed.parquet")
    return ResultTable(out).read(spark, STATUS_COUNTS)


def stream_top_resources(spark: SparkSession, folder: str, out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    out, checkpoint = _paths(spark, "stream_top_resources", out, checkpoint)
    top_resources_stream(spark, folder, out, checkpoint, glob="access_feed.parquet")
    return ResultTable(out).read(spark, RESOURCE_COUNTS)


def stream_access_ingest(spark: SparkSession, folder: str, out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    out, checkpoint = _paths(spark, "stream_access_ingest", out, checkpoint)
    access_ingest_stream(spark, folder, out, checkpoint, glob="access_feed.parquet")
    return AppendTable(out, INGESTED, keys=["file_name", "line_no"], group="file_name").read(spark)


def stream_hourly_traffic(spark: SparkSession, folder: str, out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    out, checkpoint = _paths(spark, "stream_hourly_traffic", out, checkpoint)
    hourly_traffic_stream(spark, folder, out, checkpoint, glob="access_feed.parquet")
    return ResultTable(out).read(spark, HOURLY)


def stream_error_rate_windows(spark: SparkSession, folder: str, out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    out, checkpoint = _paths(spark, "stream_error_rate_windows", out, checkpoint)
    error_rate_windows_stream(spark, folder, out, checkpoint, glob="access_feed.parquet")
    return read_file_sink(spark, out, ERROR_WINDOWS)


def stream_client_sessions(spark: SparkSession, folder: str, out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    out, checkpoint = _paths(spark, "stream_client_sessions", out, checkpoint)
    client_sessions_stream(spark, folder, out, checkpoint, glob="access_feed.parquet")
    return read_file_sink(spark, out, SESSIONS)


def stream_server_outages(spark: SparkSession, folder: str, out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    out, checkpoint = _paths(spark, "stream_server_outages", out, checkpoint)
    server_outages_stream(spark, folder, out, checkpoint, glob="access_feed.parquet")
    return ResultTable(out).read(spark, OUTAGES)
