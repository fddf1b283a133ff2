"""Sales jobs over a folder holding ``sales_feed`` (and ``feed_files`` where noted)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators import city_spelling, level_shifts
from feedlens.operators import sales as ops
from feedlens.sources.tables import load_table, sales_feed
from feedlens.sources.text_lines import LINES_COLUMNS


def sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    return sales_feed(spark, folder).select(*LINES_COLUMNS)


def parsed_sales(spark: SparkSession, folder: str) -> DataFrame:
    return ops.parse_sales(sales_lines(spark, folder))


def parse_sales(spark: SparkSession, folder: str) -> DataFrame:
    return parsed_sales(spark, folder)


def sales_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return ops.sales_by_city(parsed_sales(spark, folder))


def sales_by_city_year(spark: SparkSession, folder: str) -> DataFrame:
    return ops.sales_by_city_year(parsed_sales(spark, folder))


def sales_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return ops.sales_by_product(parsed_sales(spark, folder))


def sales_by_city_product(spark: SparkSession, folder: str) -> DataFrame:
    return ops.sales_by_city_product(parsed_sales(spark, folder))


def sales_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return ops.sales_by_year(parsed_sales(spark, folder))


def sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return ops.sales_by_month(parsed_sales(spark, folder))


def daily_sales_totals(spark: SparkSession, folder: str) -> DataFrame:
    return ops.daily_sales_totals(parsed_sales(spark, folder))


def city_year_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return ops.city_year_rollup(parsed_sales(spark, folder))


def top_cities_per_year(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    return ops.top_cities_per_year(parsed_sales(spark, folder), n)


def city_year_growth(spark: SparkSession, folder: str) -> DataFrame:
    return ops.city_year_growth(parsed_sales(spark, folder))


def city_share_of_sales(spark: SparkSession, folder: str) -> DataFrame:
    return ops.city_share_of_sales(parsed_sales(spark, folder))


def distinct_products_per_city(spark: SparkSession, folder: str) -> DataFrame:
    return ops.distinct_products_per_city(parsed_sales(spark, folder))


def approx_distinct_products_per_city(spark: SparkSession, folder: str) -> DataFrame:
    return ops.approx_distinct_products_per_city(parsed_sales(spark, folder))


def refund_totals_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return ops.refund_totals_by_city(parsed_sales(spark, folder))


def sales_forecast_next_year(spark: SparkSession, folder: str) -> DataFrame:
    return ops.sales_forecast_next_year(parsed_sales(spark, folder))


def price_quantiles_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return ops.price_quantiles_by_city(parsed_sales(spark, folder))


def sales_by_store(spark: SparkSession, folder: str) -> DataFrame:
    return ops.sales_by_store(parsed_sales(spark, folder))


def store_city_mix(spark: SparkSession, folder: str) -> DataFrame:
    return ops.store_city_mix(parsed_sales(spark, folder))


def sales_by_intended_city(spark: SparkSession, folder: str) -> DataFrame:
    """Totals over till files and hand-typed sheets, with misspelt cities credited to the city that was meant."""
    typed = load_table(spark, folder, "typed_sales").select(*LINES_COLUMNS)
    return city_spelling.sales_by_intended_city(ops.parse_sales(sales_lines(spark, folder).unionByName(typed)))


def sales_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    return level_shifts.sales_level_shifts(parsed_sales(spark, folder))
