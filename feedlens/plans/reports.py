"""End-to-end jobs (read lines, parse, report) and their text and table exports."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.number_text import java_double_text_udf
from feedlens.functions.timeparts import utc_day
from feedlens.operators import access as access_ops
from feedlens.operators import sales as sales_ops
from feedlens.sources.lookup_store import file_ranges, store_for_lookups
from feedlens.sources.published import publish
from feedlens.sources.storage import fresh_output_dir, materialize, path_exists, write_table
from feedlens.sources.tables import access_feed, load_table
from feedlens.sources.text_lines import read_text_lines as lines_of
from feedlens.sources.text_lines import text_values, write_text_files


def read_text_lines(spark: SparkSession, folder: str, feed: str | None = None) -> DataFrame:
    """Delivered lines of one feed ('sales' or 'access'), or of both when ``feed`` is None.

    Each row keeps its file name and line position; one trailing CR is removed from the text.
    """
    parts = []
    if feed in (None, "sales"):
        parts.append(lines_of(load_table(spark, folder, "sales_feed"), "sales"))
    if feed in (None, "access"):
        parts.append(lines_of(load_table(spark, folder, "access_feed"), "access"))
    if not parts:
        raise ValueError(f"unknown feed {feed!r}; expected 'sales' or 'access'")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def city_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read every delivered sales line as text, clean and type it, and total the price per city."""
    return sales_ops.sales_by_city(sales_ops.parse_sales(read_text_lines(spark, folder, "sales")))


def city_year_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read every sales line as text and total per city and year, in joined 'city_year' key order."""
    return sales_ops.sales_by_city_year(sales_ops.parse_sales(read_text_lines(spark, folder, "sales")))


def export_totals(totals: DataFrame, path: str) -> DataFrame:
    """Write one '(city_year,total)' text line per row of ordered per-city-per-year totals.

    Refuses an existing ``path``. The total is written as the JVM prints a double (shortest
    digits, scientific notation outside [0.001, 10^7)). The write keeps the global sort, so reading
    the part files in name order gives the lines in key order. Returns the lines read back.
    """
    spark = totals.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(f"output folder already exists: {path}")
    lines = totals.select(
        F.concat(
            F.lit("("), F.col("city"), F.lit("_"), F.col("year"), F.lit(","), java_double_text_udf(F.col("total")), F.lit(")")
        ).alias("line")
    )
    lines.write.mode("errorifexists").text(path)
    return spark.read.text(path).select(F.col("value").alias("line"))


def city_year_totals_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Export per-city-per-year totals as a text folder (a new folder under the shared directory by default)."""
    totals = sales_ops.sales_by_city_year(sales_ops.parse_sales(read_text_lines(spark, folder, "sales")))
    return export_totals(totals, out or fresh_output_dir(spark, "city_year_totals"))


def access_log_report(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Volume, error rate, top addresses, top resources and status counts from one parse of the log.

    The parse feeds one grouping-sets aggregation shared by the four sections (see
    ``feedlens.operators.access.access_log_report``); no parsed rows are cached.
    """
    parsed = access_ops.parse_access_log(access_feed(spark, folder)).select("ip", "resource", "status")
    return access_ops.access_log_report(parsed, n)


def access_partitioned_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish timed requests in folders by UTC event day, and read them back.

    A rerun replaces the days it writes and leaves other days alone (see ``sources.published``). Rows
    without an event time go to the NULL day.
    """
    path = out or fresh_output_dir(spark, "access_by_day")
    timed = access_ops.parse_access_time(access_feed(spark, folder))
    rows = timed.withColumn("day", utc_day(F.col("event_ts")))
    return publish(rows, path, "day")


def access_anonymized_export(spark: SparkSession, folder: str, out: str | None = None, secret: str | None = None) -> DataFrame:
    """Publish timed requests with a pseudonym for each address, and read them back; a rerun replaces them.

    The same ``secret`` gives the same pseudonyms in every run. Without one a new secret is drawn and forgotten, so
    that the clients of two runs can't be matched.
    """
    path = out or fresh_output_dir(spark, "anonymized-access")
    rows = access_ops.anonymized(access_ops.parse_access_time(access_feed(spark, folder)), secret or secrets.token_hex(32))
    return publish(rows, path)


def access_lookup_store(spark: SparkSession, folder: str, out: str | None = None, files: int = 64) -> DataFrame:
    """Store timed requests for lookups by client or hour, and list the files with the addresses and times in each."""
    path = out or fresh_output_dir(spark, "access-lookup")
    store_for_lookups(access_ops.parse_access_time(access_feed(spark, folder)), path, files)
    return file_ranges(spark.read.parquet(path))


def text_folder_reports(spark: SparkSession, folder: str, sales_path: str | None = None, log_path: str | None = None) -> DataFrame:
    """Sales per city, sales per city and year, and the access-log report, from folders of raw text files.

    Rows are (section, key, value). A path that isn't given is replaced by a new folder with the delivered lines
    of ``folder`` as text files. Each text folder is read and parsed once.
    """
    if sales_path is None:
        sales_path = fresh_output_dir(spark, "sales-text")
        write_text_files(load_table(spark, folder, "sales_feed"), sales_path)
    if log_path is None:
        log_path = fresh_output_dir(spark, "access-text")
        write_text_files(access_feed(spark, folder), log_path)
    sales = sales_ops.parse_sales(text_values(spark, sales_path))
    totals = materialize(sales.groupBy("city", "year").agg(F.sum("price").alias("total")))
    cities = totals.groupBy("city").agg(F.sum("total").alias("value")).select(F.lit("city").alias("section"), F.col("city").alias("key"), "value")
    key = sales_ops.joined_key(F.col("city"), F.col("year"))
    years = totals.where("year IS NOT NULL").select(F.lit("city_year").alias("section"), key.alias("key"), F.col("total").alias("value"))
    requests = access_ops.parse_access_log(text_values(spark, log_path)).select("ip", "resource", "status")
    return cities.unionByName(years).unionByName(access_ops.access_log_report(requests))


def write_report(df: DataFrame, spark: SparkSession, label: str, out: str | None) -> DataFrame:
    return write_table(df, out or fresh_output_dir(spark, label))
