"""Complete "not modified" captures of a web archive with the page that they refer to.

A revisit record holds no content: the server said that the page was as before. Its content is that of the latest
earlier full response for the same URL, provided that the validators (ETag, Last-Modified) agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.ordered import in_runs, same
from feedlens.llm.url_filter import canonical
from feedlens.sources.storage import fresh_output_dir, write_table

#: Headers that a "not modified" answer may renew; all others stay as the full response had them.
RENEWED = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
COLUMNS = ("record_id", "url", "captured_at", "kind", "status", "headers", "content")


def lowered(headers: Column) -> Column:
    """Headers with names in lower case; of names equal but for case the last counts. No headers for NULL."""
    entries = F.map_entries(headers)
    names = F.transform(entries, lambda e: F.lower(e["key"]))
    last = F.filter(F.transform(entries, lambda e, i: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value"), i.alias("at"))), lambda e: e["at"] + 1 == F.size(names) - F.array_position(F.reverse(names), e["key"]).cast("int") + 1)
    return F.coalesce(F.map_from_entries(F.transform(last, lambda e: F.struct(e["key"], e["value"]))), F.create_map().cast("map<string,string>"))


def outcome(revisit: Column, response: Column) -> Column:
    """``resolved``, or why not: ``missing`` (no earlier response), ``changed`` (validators differ), ``unverified`` (none on both sides)."""
    strong = [F.regexp_replace(side["etag"], "^W/", "") for side in (revisit, response)]
    dates = [side["modified"] for side in (revisit, response)]
    agree = F.coalesce(strong[0] == strong[1], dates[0] == dates[1])
    return F.when(response.isNull(), "missing").when(agree.isNull(), "unverified").when(agree, "resolved").otherwise("changed")


def latest_responses(records: DataFrame) -> DataFrame:
    """For each revisit of ``records``: record_id, ``source_id`` (the latest earlier full response) and ``outcome``.

    An as-of join without a join on the URL: records are laid out by URL and time in runs of like size. Each run
    looks back within itself, and takes over the last response of the runs before it. The captures
    of one URL may thus fill many runs. Content isn't moved.
    """
    headers = lowered(F.col("headers"))
    full = (F.col("kind") == "response") & (F.col("status") == 200)
    seen = F.struct("record_id", headers["etag"].alias("etag"), headers["last-modified"].alias("modified"))
    rows = records.where("url IS NOT NULL AND captured_at IS NOT NULL").select(canonical(F.col("url")).alias("key"), "captured_at", "record_id", F.coalesce(full, F.lit(False)).alias("full"), "kind", seen.alias("seen"))
    order = [F.col("captured_at"), F.col("full"), F.col("record_id")]  # a response at the same instant isn't earlier
    runs = in_runs(rows.where("key IS NOT NULL AND (full OR kind = 'revisit')"), ["key"], order, "captures")
    response = F.when(F.col("full"), F.col("seen"))
    within = Window.partitionBy("key", "_run").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ends = runs.groupBy("key", "_run").agg(F.max_by("seen", F.when(F.col("full"), F.struct("captured_at", "record_id"))).alias("end"))
    before = ends.select("key", "_run", F.last("end", ignorenulls=True).over(Window.partitionBy("key").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    found = runs.withColumn("within", F.last(response, ignorenulls=True).over(within))
    found = found.where("kind = 'revisit'").join(before, same(runs, before, ["key", "_run"]))
    found = found.withColumn("source", F.coalesce("within", "before"))
    return found.select("record_id", F.col("source.record_id").alias("source_id"), outcome(F.col("seen"), F.col("source")).alias("outcome"))


def resolved(records: DataFrame) -> DataFrame:
    """``records`` (COLUMNS) with content, status and headers filled in for revisits, and source_id and ``outcome``.

    Revisits that can't be resolved keep what they have, as do all other records (outcome NULL). A revisit without a
    URL or a time is ``missing``. record_id must be unique among full responses; repeated revisits stay.
    """
    spark = records.sparkSession
    records = records.select(*COLUMNS)
    revisit = F.coalesce(F.col("kind") == "revisit", F.lit(False))
    found = write_table(latest_responses(records).dropDuplicates(["record_id"]), fresh_output_dir(spark, "revisit-sources"))
    found = found.withColumnRenamed("record_id", "_id")
    asked = records.where(revisit).join(found, F.col("record_id") == F.col("_id"), "left").drop("_id")
    asked = asked.withColumn("_wanted", F.when(F.col("outcome") == "resolved", F.col("source_id")))
    sources = records.where("kind = 'response' AND status = 200").select(F.col("record_id").alias("_id"), F.col("status").alias("_status"), lowered(F.col("headers")).alias("_headers"), F.col("content").alias("_content"))
    filled = asked.where("_wanted IS NOT NULL").join(sources, F.col("_wanted") == F.col("_id"))
    renewed = F.map_filter(lowered(F.col("headers")), lambda name, _: name.isin(*RENEWED))
    kept = F.map_filter("_headers", lambda name, _: ~F.array_contains(F.map_keys(renewed), name))
    filled = filled.withColumns({"status": F.col("_status"), "content": F.col("_content"), "headers": F.map_concat(kept, renewed)})
    columns = [*COLUMNS, "source_id", "outcome"]
    rest = asked.where("_wanted IS NULL").withColumn("outcome", F.coalesce("outcome", F.lit("missing")))
    others = records.where(~revisit).withColumns({"source_id": F.lit(None).cast(records.schema["record_id"].dataType), "outcome": F.lit(None).cast("string")})
    return others.select(*columns).unionByName(rest.select(*columns)).unionByName(filled.select(*columns))
