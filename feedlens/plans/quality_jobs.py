"""Data-quality jobs: they write their report or quarantine table and return it as stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators import access_quality as aq
from feedlens.operators import sales_quality as sq
from feedlens.operators.sales import parse_sales
from feedlens.plans.reports import write_report
from feedlens.sources.tables import access_feed, feed_files, sales_feed
from feedlens.sources.text_lines import LINES_COLUMNS


def _sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    return sales_feed(spark, folder).select(*LINES_COLUMNS)


def sales_line_audit(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return write_report(sq.sales_line_audit(_sales_lines(spark, folder)), spark, "sales_line_audit", out)


def sales_rejects(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return write_report(sq.sales_rejects(_sales_lines(spark, folder)), spark, "sales_rejects", out)


def missed_sales_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return sq.missed_sales_by_city(_sales_lines(spark, folder))


def city_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return sq.city_name_variants(parse_sales(_sales_lines(spark, folder)))


def sales_by_city_folded(spark: SparkSession, folder: str) -> DataFrame:
    return sq.sales_by_city_folded(parse_sales(_sales_lines(spark, folder)))


def sales_file_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    return sq.sales_file_redeliveries(_sales_lines(spark, folder), feed_files(spark, folder))


def sales_by_city_year_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    return sq.sales_by_city_year_deduplicated(_sales_lines(spark, folder), feed_files(spark, folder))


def access_line_audit(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    report = aq.access_line_audit(access_feed(spark, folder), feed_files(spark, folder))
    return write_report(report, spark, "access_line_audit", out)


def access_rejects(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return write_report(aq.access_rejects(access_feed(spark, folder)), spark, "access_rejects", out)


def access_dedup(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return write_report(aq.access_dedup(access_feed(spark, folder)), spark, "access_dedup", out)


def request_stats_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    return aq.request_stats_deduplicated(access_feed(spark, folder))


def host_error_rates(spark: SparkSession, folder: str) -> DataFrame:
    return aq.host_error_rates(access_feed(spark, folder), feed_files(spark, folder))


def edge_server_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return aq.edge_server_traffic(access_feed(spark, folder))
