"""Data-quality jobs over raw access-log lines: per-file audits, rejects, duplicates and hosts.

Per-file figures are aggregated from the lines first (one partial row per file and task), and
only then joined with the file table, so the join is between two tables of files, never between
the lines and anything else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions import access_fields as A
from feedlens.operators.access import classify_access_lines, error_pct, is_error
from feedlens.operators.access import parse_access_log, request_stats
from feedlens.operators.sales import file_folder

# A line written west of UTC: the common-log prefix with a '-hhmm' offset instead of '+hhmm'.
WEST_OFFSET_PATTERN = r'^(\S+ - \S+ \[\S+) -([0-9]{4}\] ")'


def _ok() -> Column:
    return F.col("matched") & F.col("status").isNotNull() & F.col("response_size").isNotNull()


def would_parse(value: Column) -> Column:
    """Whether a raw line parses: the pattern matches and status and size are valid numbers."""
    toks = A.matched_tokens(value)
    fields = A.fields_from_tokens(toks)
    return (F.size(toks) == 10) & fields["status"].isNotNull() & fields["response_size"].isNotNull()


def _per_file(lines: DataFrame) -> DataFrame:
    """Per file: lines, parsed rows and errors among them."""
    classified = classify_access_lines(lines)
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(_ok()).alias("requests"),
        F.count_if(_ok() & is_error(F.col("status"))).alias("errors"),
    )


def host_error_rates(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines, parsed requests, errors and error rate per host that shipped the log files.

    Files without a ``feed_files`` row or with an unknown host form the NULL-host group.
    """
    per_file = _per_file(lines)
    hosts = files.select("file_name", "host").dropDuplicates(["file_name"])
    per_host = per_file.join(hosts, "file_name", "left").groupBy("host").agg(
        F.sum("lines").alias("lines"), F.sum("requests").alias("requests"), F.sum("errors").alias("errors")
    )
    return per_host.select(
        "host",
        F.col("lines").cast("bigint"),
        F.col("requests").cast("bigint"),
        F.col("errors").cast("bigint"),
        error_pct(F.col("errors"), F.col("requests")).alias("error_pct"),
    )


def access_line_audit(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per delivered log file: lines, parsed, dropped, repeated deliveries, west-offset drops, host.

    ``repeats`` counts rows beyond the first per (file_name, line_no). ``west_offset`` counts
    dropped lines with a '-hhmm' offset that would parse with '+' in its place, i.e. lines lost
    only because the server writes local time west of UTC.
    """
    classified = classify_access_lines(lines, keep=("value",))
    fixed = F.regexp_replace(F.col("value"), WEST_OFFSET_PATTERN, "$1 +$2")
    west = ~_ok() & F.col("value").rlike(WEST_OFFSET_PATTERN) & would_parse(fixed)
    per_file = classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(_ok()).alias("parsed"),
        F.count_distinct("line_no").alias("_positions"),
        F.count_if(west).alias("west_offset"),
    )
    hosts = files.select("file_name", "host").dropDuplicates(["file_name"])
    return per_file.join(hosts, "file_name", "left").select(
        "file_name",
        "host",
        "lines",
        "parsed",
        (F.col("lines") - F.col("parsed")).alias("dropped"),
        (F.col("lines") - F.col("_positions")).alias("repeats"),
        "west_offset",
    )


def access_rejects(lines: DataFrame) -> DataFrame:
    """Every line the parser drops, unchanged, with why: 'pattern', 'status' or 'size'.

    Rejects plus parsed rows add up to the input row count.
    """
    classified = classify_access_lines(lines, keep=("value",))
    reason = (
        F.when(~F.col("matched"), "pattern").when(F.col("status").isNull(), "status").otherwise("size")
    )
    return classified.where(~_ok()).select("file_name", "line_no", "value", reason.alias("reason"))


def access_dedup(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no), keeping the earliest ``ingest_ts`` among its copies.

    Copies of a record share their text, so it is part of the key and the time is all that is
    aggregated. Equal text at other positions or in other files is kept. Positions are near unique,
    so the shuffle has no hot key.
    """
    return lines.groupBy("file_name", "line_no", "value").agg(F.min("ingest_ts").alias("ingest_ts"))


def request_stats_deduplicated(lines: DataFrame) -> DataFrame:
    """Request count, errors and error percentage after removing repeated deliveries.

    Copies of a record share their text, so lines are parsed first and only the parsed
    ``(file_name, line_no, status)`` triples are deduplicated: the shuffle carries three small
    columns instead of raw lines.
    """
    parsed = parse_access_log(lines).select("file_name", "line_no", "status")
    unique = parsed.groupBy("file_name", "line_no").agg(F.min("status").alias("status"))
    return request_stats(unique)


def edge_server_traffic(lines: DataFrame) -> DataFrame:
    """Lines, parsed requests, errors and bytes per edge server, named by the log file's folder.

    Independent of the file table, so it also covers files the table does not know.
    """
    classified = classify_access_lines(lines)
    ok = _ok()
    return classified.groupBy(file_folder(F.col("file_name")).alias("server")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(ok).alias("requests"),
        F.count_if(ok & is_error(F.col("status"))).alias("errors"),
        F.sum(F.when(ok, F.col("response_size"))).alias("bytes"),
    )
