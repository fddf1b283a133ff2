"""Text lines as a table: from delivered line tables or from raw text folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINES_COLUMNS = ("file_name", "line_no", "value")


def drop_one_carriage_return(value: F.Column) -> F.Column:
    """The line without one trailing CR (left by CRLF files); nothing else changes."""
    return F.when(value.endswith("\r"), value.substr(F.lit(1), F.char_length(value) - 1)).otherwise(value)


def read_text_lines(feed_table: DataFrame, feed: str) -> DataFrame:
    """Lines of a delivered feed table as a text reader returns them.

    One row per input row, repeats included, with ``file_name`` and ``line_no`` unchanged and one
    trailing carriage return removed from ``value``. Spaces, tabs, empty lines and invalid
    characters are kept, because cleaning belongs to the parsers.
    """
    return feed_table.select(
        F.lit(feed).alias("feed"),
        "file_name",
        "line_no",
        drop_one_carriage_return(F.col("value")).alias("value"),
    )


def text_values(spark: SparkSession, path: str) -> DataFrame:
    """Lines of all text files under ``path`` as (file_name, line_no, value), for totals that need no line numbers.

    ``line_no`` is NULL, so nothing is shuffled to find it. CR, LF and CRLF end a line, a leading byte-order mark
    is dropped, and bytes that aren't UTF-8 become U+FFFD.
    """
    raw = spark.read.option("recursiveFileLookup", True).text(path)
    return raw.select(F.col("_metadata.file_path").alias("file_name"), F.lit(None).cast("long").alias("line_no"), F.make_valid_utf8("value").alias("value"))


def write_text_files(lines: DataFrame, path: str) -> None:
    """Write ``lines`` (file_name, line_no, value) to the new folder ``path``: a text file for each name, in line order."""
    placed = lines.repartition("file_name").sortWithinPartitions("file_name", "line_no")
    placed.select("file_name", "value").write.mode("errorifexists").partitionBy("file_name").text(path)


def read_text_files(spark: SparkSession, path: str, repair_utf8: bool = True) -> DataFrame:
    """Read raw text files (a file, folder or glob) as ``(file_name, line_no, value)``.

    With ``repair_utf8`` (the default) byte sequences that are not valid UTF-8 become U+FFFD, as a
    text decoder would return them, so equal-looking keys cannot split on stray bytes.

    Spark splits large files into blocks read by different tasks and does not number lines. The
    line number is rebuilt without moving a file into one task: each block's rows are counted
    (a small table with one row per block), a running sum over a file's blocks gives the number of
    lines before each block, and a row's position inside its block comes from its
    ``monotonically_increasing_id`` (consecutive within a block, since one task reads a block in
    order). CR, LF and CRLF all end a line.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_id"),
        (F.make_valid_utf8("value") if repair_utf8 else F.col("value")).alias("value"),
    )
    blocks = raw.groupBy("file_name", "block_start").agg(
        F.count(F.lit(1)).alias("block_rows"), F.min("row_id").alias("first_row_id")
    )
    earlier = Window.partitionBy("file_name").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("lines_before", F.coalesce(F.sum("block_rows").over(earlier), F.lit(0)))
    return raw.join(blocks, ["file_name", "block_start"]).select(
        "file_name",
        (F.col("lines_before") + F.col("row_id") - F.col("first_row_id") + 1).alias("line_no"),
        "value",
    )
