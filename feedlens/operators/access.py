"""Typed requests from access-log lines, and the request aggregates built on them.

``parse_access_log`` evaluates the line pattern once per line: the matched prefix is split into
its ten space-separated tokens inside a one-element ``explode``, which keeps Catalyst from copying
the regex into the pushed-down filter and every projected field. Everything else is built-in
aggregation (partial aggregation before each shuffle), so a monitoring address sending a tenth of
all lines adds one partial row per task rather than a hot partition.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions import access_fields as A
from feedlens.functions.timeparts import utc_day
from feedlens.sources.storage import materialize

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("ip", T.StringType()),
        T.StructField("date_time", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("resource", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("response_size", T.LongType()),
    ]
)

REQUEST_FIELDS = [f.name for f in REQUEST_SCHEMA.fields]


def classify_access_lines(lines: DataFrame, keep: tuple[str, ...] = (), with_rest: bool = False) -> DataFrame:
    """Every line with its match result: the typed fields plus ``matched``.

    ``status`` is NULL when it overflows 32 bits and ``response_size`` when the size is not '-'
    or a 64-bit integer. ``keep`` names extra input columns to carry; ``with_rest`` adds ``rest``,
    the text after the matched size (where the combined format's referrer and agent live).
    """
    carried = ["file_name", "line_no", *keep] + (["value"] if with_rest else [])
    staged = lines.select(*carried, F.explode(F.array(A.matched_tokens(F.col("value")))).alias("_tok"))
    fields = A.fields_from_tokens(F.col("_tok"))
    matched = F.size("_tok") == 10
    extra: list[Column] = []
    if with_rest:
        match_chars = F.char_length(F.array_join(F.col("_tok"), " "))
        extra.append(F.when(matched, F.col("value").substr(match_chars + 1, F.lit(1 << 30))).alias("rest"))
    return staged.select(
        "file_name",
        "line_no",
        *keep,
        matched.alias("matched"),
        *[F.when(matched, expr).alias(name) for name, expr in fields.items()],
        *extra,
    )


def parse_access_log(lines: DataFrame, keep: tuple[str, ...] = (), with_rest: bool = False) -> DataFrame:
    """Typed request rows from raw lines ``(file_name, line_no, value, ...)``.

    One row per line that matches the access-log pattern (repeats included) with a status that
    fits a signed 32-bit integer and a size that is '-' (0) or a signed 64-bit integer; every other
    line is dropped. Note that the offset must start with '+': a server writing local time west of
    UTC ('-0500') produces no rows at all. ``date_time`` is the bracketed time with its offset and
    ``resource`` is verbatim, query string included.
    """
    classified = classify_access_lines(lines, keep, with_rest)
    ok = F.col("matched") & F.col("status").isNotNull() & F.col("response_size").isNotNull()
    out = [*REQUEST_FIELDS, *keep] + (["rest"] if with_rest else [])
    return classified.where(ok).select(*out)


def with_event_time(requests: DataFrame) -> DataFrame:
    """Requests with ``event_ts``, the UTC instant of ``date_time`` (NULL when it is not a real time)."""
    return requests.withColumn("event_ts", A.event_time(F.col("date_time")))


def parse_access_time(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parsed requests with ``event_ts`` in place of ``date_time``; rows with an unreadable time are kept."""
    timed = with_event_time(parse_access_log(lines, keep))
    return timed.select(
        "file_name", "line_no", "ip", "method", "resource", "status", "response_size", "event_ts", *keep
    )


def is_error(status: Column) -> Column:
    return status >= 400


def error_pct(errors: Column, requests: Column) -> Column:
    """errors / requests * 100, NULL when there is no request."""
    return F.try_divide(errors, requests) * 100


def request_stats(requests: DataFrame) -> DataFrame:
    """One row: parsed requests, those with status >= 400, and their percentage (0.0 when empty).

    A global aggregate: every task sends one partial row, and an empty input still gives a row.
    """
    agg = requests.agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.count_if(is_error(F.col("status"))).alias("total_errors"),
    )
    pct = F.coalesce(error_pct(F.col("total_errors"), F.col("total_requests")), F.lit(0.0))
    return agg.select("total_requests", "total_errors", pct.alias("error_pct"))


def top_ips(requests: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` addresses with the most requests, most first; ties broken by address ascending.

    Plans as partial count, shuffle, final count and a ``TakeOrderedAndProject`` that keeps only
    ``n`` rows per task before the last merge.
    """
    counts = requests.groupBy("ip").agg(F.count(F.lit(1)).alias("requests"))
    return counts.orderBy(F.desc("requests"), F.asc("ip")).limit(n)


def top_resources(requests: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most requested resources (verbatim, query string included), most first."""
    counts = requests.groupBy("resource").agg(F.count(F.lit(1)).alias("requests"))
    return counts.orderBy(F.desc("requests"), F.asc("resource")).limit(n)


def status_distribution(requests: DataFrame) -> DataFrame:
    """Requests per status code, ascending by code (codes outside 100-599 kept)."""
    counts = requests.groupBy("status").agg(F.count(F.lit(1)).alias("requests"))
    return counts.orderBy("status")


def status_class(status: Column) -> Column:
    """'1xx' .. '5xx' for codes 100-599, else 'other'."""
    return F.when(
        (status >= 100) & (status <= 599), F.concat((status / 100).cast("int").cast("string"), F.lit("xx"))
    ).otherwise(F.lit("other"))


def status_class_distribution(requests: DataFrame) -> DataFrame:
    """Requests per status class and their percentage of all parsed requests."""
    counts = requests.groupBy(status_class(F.col("status")).alias("status_class")).agg(
        F.count(F.lit(1)).alias("requests")
    )
    total = counts.select(F.sum("requests")).scalar()
    return counts.select("status_class", "requests", (F.col("requests") / total * 100).alias("pct"))


def method_distribution(requests: DataFrame) -> DataFrame:
    """Requests and errors per method string exactly as written ('get' and 'GET' apart)."""
    return requests.groupBy("method").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(is_error(F.col("status"))).alias("errors")
    )


def bytes_by_resource(requests: DataFrame) -> DataFrame:
    """Requests, summed and largest response size per resource.

    The sum is kept as DECIMAL(38,0) and checked against the BIGINT range, so an overflow raises
    an error whatever the session's ANSI setting, instead of wrapping.
    """
    agg = requests.groupBy("resource").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.col("response_size").cast("decimal(38,0)")).alias("_total"),
        F.max("response_size").alias("max_bytes"),
    )
    fits = F.col("_total").between(-(2**63), 2**63 - 1)
    total = F.when(fits, F.col("_total").cast("bigint")).otherwise(
        F.raise_error(F.concat(F.lit("total_bytes overflows BIGINT for resource "), F.col("resource")))
    )
    return agg.select("resource", "requests", total.cast("bigint").alias("total_bytes"), "max_bytes")


def top_error_resources(requests: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` resources with the most failed requests, with their request count and error rate."""
    per = requests.groupBy("resource").agg(
        F.count_if(is_error(F.col("status"))).alias("errors"), F.count(F.lit(1)).alias("requests")
    )
    return (
        per.where(F.col("errors") > 0)
        .orderBy(F.desc("errors"), F.asc("resource"))
        .limit(n)
        .select("resource", "errors", "requests", error_pct(F.col("errors"), F.col("requests")).alias("error_pct"))
    )


def resource_path(resource: Column) -> Column:
    """The resource up to (not including) its first '?', or the whole resource."""
    return F.substring_index(resource, "?", 1)


def anonymized(timed: DataFrame, secret: str) -> DataFrame:
    """Requests with a keyed hash of the address as ``client`` and without all that might name a visitor.

    Without the secret nobody can tell an address's pseudonym, not even from a list of all addresses.
    """
    inner, outer = [hashlib.sha256(f"{use}:{secret}".encode()).hexdigest() for use in ("inner", "outer")]
    client = F.sha2(F.concat(F.lit(outer), F.sha2(F.concat(F.lit(inner), F.col("ip")), 256)), 256)
    return timed.select(client.alias("client"), "event_ts", "method", resource_path(F.col("resource")).alias("path"), "status", "response_size")


def resource_path_counts(requests: DataFrame) -> DataFrame:
    """Requests, distinct raw resources and errors per path with the query string removed."""
    return requests.groupBy(resource_path(F.col("resource")).alias("path")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("resource").alias("variants"),
        F.count_if(is_error(F.col("status"))).alias("errors"),
    )


def resource_status_matrix(requests: DataFrame) -> DataFrame:
    """Per resource, requests split into 2xx, 3xx, 4xx, 5xx and other status codes."""
    s = F.col("status")

    def between(lo: int, hi: int) -> Column:
        return F.count_if((s >= lo) & (s <= hi))

    return requests.groupBy("resource").agg(
        between(200, 299).alias("s2xx"),
        between(300, 399).alias("s3xx"),
        between(400, 499).alias("s4xx"),
        between(500, 599).alias("s5xx"),
        F.count_if((s < 200) | (s > 599)).alias("other"),
    )


def ip_request_histogram(requests: DataFrame) -> DataFrame:
    """How many addresses, and how many requests, fall in each power-of-two band of request counts.

    ``band_low`` is the largest power of two not above an address's count, computed exactly from
    the bit length of the count.
    """
    per_ip = requests.groupBy("ip").agg(F.count(F.lit(1)).alias("_n"))
    band = F.expr("shiftleft(1L, length(bin(_n)) - 1)")
    return per_ip.groupBy(band.alias("band_low")).agg(
        F.count(F.lit(1)).alias("clients"), F.sum("_n").alias("requests")
    )


def top_referrer_hosts(requests_with_rest: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` referrer hosts behind the most requests (needs ``rest`` from ``with_rest=True``)."""
    host = A.referrer_host(A.referrer_text(F.col("rest")))
    counts = (
        requests_with_rest.select(host.alias("referrer_host"))
        .where(F.col("referrer_host").isNotNull())
        .groupBy("referrer_host")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    return counts.orderBy(F.desc("requests"), F.asc("referrer_host")).limit(n)


def broken_links(timed_with_rest: DataFrame) -> DataFrame:
    """Links to missing pages: each (page, target) with a 404, how often it is followed, and when it last worked.

    ``page`` is the referrer before its first '?' or '#', ``target`` the requested path. Counts are aggregated
    partially, so a link followed by everyone costs one row per task and address.
    """
    s = F.col("status")
    links = timed_with_rest.withColumn("_referrer", A.referrer_text(F.col("rest"))).where(F.contains("_referrer", F.lit("://")))
    per_link = links.groupBy(F.regexp_extract("_referrer", "^[^?#]*", 0).alias("page"), resource_path(F.col("resource")).alias("target")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(s == 404).alias("missing"),
        F.count_distinct(F.when(s == 404, F.col("ip"))).alias("clients"),
        F.max(F.when(s == 404, F.col("event_ts"))).alias("last_missing"),
        F.max(F.when(s < 400, F.col("event_ts"))).alias("last_found"),
    )
    return per_link.where(F.col("missing") > 0)


def user_agent_counts(requests_with_rest: DataFrame) -> DataFrame:
    """Requests and distinct addresses per user agent (NULL when the line has no referrer/agent pair)."""
    return (
        requests_with_rest.select("ip", A.agent_text(F.col("rest")).alias("agent"))
        .groupBy("agent")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("ip").alias("clients"))
    )


def access_log_report(requests: DataFrame, n: int = 5) -> DataFrame:
    """Volume, error rate, top addresses, top resources and status counts as (section, key, value).

    One aggregation over GROUPING SETS ((ip), (resource), (status), ()) computes every count from
    a single pass over the parsed requests: each row is expanded once per set inside the task and
    partially aggregated before the shuffle. That aggregate (one row per distinct key, far smaller
    than the log) is checkpointed to the shared directory, and the four sections read it: the log
    is parsed once and no parsed rows are cached. Top sections keep ``n`` keys, ties broken by key
    ascending.
    """
    counts = materialize(
        requests.groupingSets([["ip"], ["resource"], ["status"], []], "ip", "resource", "status").agg(
            F.count(F.lit(1)).alias("_n"),
            F.count_if(is_error(F.col("status"))).alias("_e"),
            F.grouping_id().alias("_gid"),
        )
    )
    zero = requests.sparkSession.createDataFrame([(0, 0)], "_n bigint, _e bigint")
    total = (
        counts.where(F.col("_gid") == 7)
        .select("_n", "_e")
        .unionByName(zero)
        .agg(F.sum("_n").alias("_n"), F.sum("_e").alias("_e"))
    )
    stats_rows = total.select(
        F.inline(
            F.array(
                F.struct(F.lit("total_requests").alias("key"), F.col("_n").cast("double").alias("value")),
                F.struct(F.lit("total_errors").alias("key"), F.col("_e").cast("double").alias("value")),
                F.struct(
                    F.lit("error_pct").alias("key"),
                    F.coalesce(error_pct(F.col("_e"), F.col("_n")), F.lit(0.0)).alias("value"),
                ),
            )
        )
    ).select(F.lit("stats").alias("section"), "key", "value")
    ips = (
        counts.where(F.col("_gid") == 3)
        .orderBy(F.desc("_n"), F.asc("ip"))
        .limit(n)
        .select(F.lit("top_ips").alias("section"), F.col("ip").alias("key"), F.col("_n").cast("double").alias("value"))
    )
    resources = (
        counts.where(F.col("_gid") == 5)
        .orderBy(F.desc("_n"), F.asc("resource"))
        .limit(n)
        .select(
            F.lit("top_resources").alias("section"), F.col("resource").alias("key"), F.col("_n").cast("double").alias("value")
        )
    )
    statuses = counts.where(F.col("_gid") == 6).select(
        F.lit("status").alias("section"), F.col("status").cast("string").alias("key"), F.col("_n").cast("double").alias("value")
    )
    return stats_rows.unionByName(ips).unionByName(resources).unionByName(statuses)


def sample_requests_by_status(requests: DataFrame, fraction: float = 0.01, seed: int = 17, lines: DataFrame | None = None) -> DataFrame:
    """Bernoulli sample: each parsed request is kept independently with probability ``fraction``.

    A hash of the seed, the request's position and its copy number decides, so the same seed and input give the
    same rows however they are partitioned. Requests at positions delivered more than once are all kept at first, and
    drawn after their copies are counted. ``lines``, the log that the requests were parsed from, names these positions
    without parsing.
    """
    rows = requests.select(*REQUEST_FIELDS)
    position = ["file_name", "line_no"]

    def drawn(copy: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), *position, copy), F.lit(1 << 40)) < int(fraction * (1 << 40))

    repeated = (rows if lines is None else lines).groupBy(*position).count().where(F.col("count") > 1).select(*[F.col(c).alias(f"_{c}") for c in position], F.lit(True).alias("_repeated"))
    same = F.col("file_name").eqNullSafe(F.col("_file_name")) & F.col("line_no").eqNullSafe(F.col("_line_no"))
    one = F.lit(1).cast("long")
    candidates = rows.join(repeated, same, "left").where(F.col("_repeated").isNotNull() | drawn(one))
    copies = candidates.groupBy(*REQUEST_FIELDS).agg(F.count(F.lit(1)).alias("_n"))
    return copies.withColumn("_copy", F.explode(F.sequence(one, F.col("_n")))).where(drawn(F.col("_copy"))).select(*REQUEST_FIELDS)


def top_ips_per_day(timed: DataFrame, n: int = 5) -> DataFrame:
    """For each UTC day, the ``n`` busiest addresses ranked 1..n (needs ``event_ts``).

    Counts per (day, ip) first; ``row_number() <= n`` over a per-day window then lets Spark apply a
    partial group limit before the shuffle.
    """
    counts = (
        timed.where(F.col("event_ts").isNotNull())
        .groupBy(utc_day(F.col("event_ts")).alias("day"), "ip")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    w = Window.partitionBy("day").orderBy(F.desc("requests"), F.asc("ip"))
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).select("day", F.col("rank").cast("int"), "ip", "requests")
