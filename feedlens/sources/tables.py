"""Load the tables a job reads from a folder of Parquet tables (one ``<name>.parquet`` each)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table; Spark prunes columns and pushes filters into the Parquet scan."""
    return spark.read.parquet(table_path(folder, name))


def access_feed(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "access_feed")


def sales_feed(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "sales_feed")


def feed_files(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "feed_files")


def client_labels(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "client_labels")
