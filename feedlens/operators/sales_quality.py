"""Data-quality jobs over raw sales lines: audits, quarantines, spelling variants, redelivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions import sales_fields as S
from feedlens.functions.text import fold_fully_udf, fold_udf
from feedlens.operators.sales import classify_sales_lines, parse_sales, sales_by_city_year
from feedlens.sources.storage import fresh_output_dir, write_table


def sales_line_audit(lines: DataFrame) -> DataFrame:
    """Per delivered sales file: lines, blank, header, short, bad_price, no_year and clean counts.

    The categories follow ``parse_sales``: blank + header + short + (four or more tokens) = lines;
    bad_price and no_year may overlap; clean lines have a number for a price and a year.
    """
    c = classify_sales_lines(lines)
    full = F.col("full")
    return c.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("blank").alias("blank"),
        F.count_if("header").alias("header"),
        F.count_if("short").alias("short"),
        F.count_if(full & ~F.col("price_ok")).alias("bad_price"),
        F.count_if(full & F.col("year").isNull()).alias("no_year"),
        F.count_if(full & F.col("price_ok") & F.col("year").isNotNull()).alias("clean"),
    )


def sales_rejects(lines: DataFrame) -> DataFrame:
    """Every line that is not a clean sale, unchanged, with the first reason that applies.

    Reasons in order: 'blank', 'header', 'short', 'bad_date' (no usable year), 'bad_price'.
    Clean lines plus rejects cover the input exactly once.
    """
    c = classify_sales_lines(lines)
    reason = (
        F.when(F.col("blank"), "blank")
        .when(F.col("header"), "header")
        .when(F.col("short"), "short")
        .when(F.col("year").isNull(), "bad_date")
        .when(~F.col("price_ok"), "bad_price")
    )
    return c.select("file_name", "line_no", "value", reason.alias("reason")).where(F.col("reason").isNotNull())


def missed_sales_by_city(lines: DataFrame) -> DataFrame:
    """Amounts that the city totals leave out because a two-word name pushed the price past the fourth token.

    A line counts as shifted when its fourth token isn't a number but a later one is; the first such number is
    the amount missed. One row per city (the second token) with a shifted line, beside the city's total.
    """
    toks = S.tokens(S.stripped_line(F.col("value")))
    classified = classify_sales_lines(lines.select("value", S.later_price(toks).alias("later")))
    missed = F.when(F.col("full") & ~F.col("price_ok"), F.col("later"))
    per_city = classified.where("NOT blank AND NOT header").groupBy("city").agg(
        F.count(missed).alias("lines"), F.sum(missed).alias("missed_total"), F.sum("price").alias("total")
    )
    return per_city.where(F.col("lines") > 0)


def city_name_variants(sales: DataFrame) -> DataFrame:
    """Folded city names (NFC + lower case) spelled in two or more raw ways, with the spellings.

    Lines are counted per raw city first, so the Python fold runs once per distinct spelling, not
    per line; ``variants`` are sorted by UTF-8 bytes.
    """
    per_city = sales.where(F.col("product").isNotNull()).groupBy("city").agg(F.count(F.lit(1)).alias("_n"))
    folded = per_city.withColumn("folded", fold_udf(F.col("city")))
    grouped = folded.groupBy("folded").agg(
        F.array_sort(F.collect_list("city")).alias("variants"), F.sum("_n").alias("lines")
    )
    return grouped.where(F.size("variants") >= 2).select("folded", "variants", F.col("lines").cast("bigint"))


def sales_by_city_folded(sales: DataFrame) -> DataFrame:
    """Line count and total per city after merging spellings that differ in case or Unicode form.

    Totals are summed per raw spelling first, folded once per spelling, then re-summed.
    """
    per_city = sales.groupBy("city").agg(F.count(F.lit(1)).alias("_n"), F.sum("price").alias("_t"))
    folded = per_city.select(fold_fully_udf(F.col("city")).alias("city"), "_n", "_t")
    return folded.groupBy("city").agg(F.sum("_n").cast("bigint").alias("lines"), F.sum("_t").alias("total"))


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """Per file, an order-aware content fingerprint: line count plus two hashes of (line_no, value).

    Combining per-line hashes with a sum and an XOR needs no ordering and no per-file task, so a
    huge file is fingerprinted by many tasks in parallel.
    """
    h1 = F.xxhash64(F.col("line_no"), F.col("value")).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("feedlens"), F.col("line_no"), F.col("value"))
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(h1).alias("_fp1"), F.bit_xor(h2).alias("_fp2")
    )


def by_position(lines: DataFrame, span: int = 100_000) -> DataFrame:
    """``lines`` with ``line_no`` replaced by the line's place in its file, from 1.

    Lines are numbered within spans of line numbers and moved on by what earlier spans hold, so no
    task sorts a whole file.
    """
    spans = lines.select("file_name", "line_no", "value", F.floor(F.col("line_no") / span).alias("_span"))
    before = Window.partitionBy("file_name").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spans.groupBy("file_name", "_span").agg(F.count(F.lit(1)).alias("_n"))
    offsets = offsets.select("file_name", "_span", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("file_name", "_span").orderBy("line_no", "value"))
    numbered = spans.withColumn("_place", place).join(offsets, ["file_name", "_span"])
    return numbered.select("file_name", (F.col("_before") + F.col("_place")).alias("line_no"), "value")


def lookalikes(lines: DataFrame) -> DataFrame:
    """Files that have as many lines with the same values as another file, in any order. Reads ``lines`` once."""
    h = F.xxhash64("value")
    totals = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("_n"), F.sum(h.cast("decimal(38,0)")).alias("_sum"), F.bit_xor(F.xxhash64(F.lit("lines"), "value")).alias("_xor"))
    totals = write_table(totals, fresh_output_dir(lines.sparkSession, "file-contents"))
    shared = totals.groupBy("_n", "_sum", "_xor").count().where(F.col("count") > 1).drop("count")
    return totals.join(shared, ["_n", "_sum", "_xor"], "left_semi").select("file_name")


def sales_file_redeliveries(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Files delivered again with identical content, each with the file it repeats.

    Only the order of lines counts, not their numbers. Files with equal fingerprints form a group; the original is the earliest ``delivered_at``
    (files without a delivery time last, then by file name in byte order). Every candidate is then
    checked line by line against its original, so a hash collision can never report a file whose
    content differs.

    All lines are read twice: to find files that look alike, and to store those files' lines. The rest works on the stored ones.
    """
    spark = lines.sparkSession
    similar = lines.join(lookalikes(lines), "file_name", "left_semi")
    similar = write_table(similar.select("file_name", "line_no", "value"), fresh_output_dir(spark, "similar-files"))
    lines = write_table(by_position(similar), fresh_output_dir(spark, "similar-files-numbered"))
    fp = file_fingerprints(lines)
    delivered = files.select("file_name", "delivered_at").dropDuplicates(["file_name"])
    ranked = fp.join(delivered, "file_name", "left").withColumn(
        "_order", F.struct(F.col("delivered_at").isNull(), F.col("delivered_at"), F.col("file_name"))
    )
    groups = ranked.groupBy("lines", "_fp1", "_fp2").agg(
        F.min("_order").alias("_first"), F.count(F.lit(1)).alias("_files")
    )
    candidates = (
        ranked.join(groups.where(F.col("_files") >= 2), ["lines", "_fp1", "_fp2"])
        .where(F.col("file_name") != F.col("_first.file_name"))
        .select("file_name", F.col("_first.file_name").alias("original_file"), "lines")
    )
    copy_lines = lines.join(candidates.select("file_name", "original_file"), "file_name").select(
        "file_name", "original_file", "line_no", "value"
    )
    originals = lines.select(
        F.col("file_name").alias("original_file"), "line_no", F.col("value").alias("_original_value")
    )
    matched = (
        copy_lines.join(originals, ["original_file", "line_no"])
        .where(F.col("value") == F.col("_original_value"))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("_same"))
    )
    return candidates.join(matched, "file_name").where(F.col("_same") == F.col("lines")).select(
        "file_name", "original_file", "lines"
    )


def sales_by_city_year_deduplicated(lines: DataFrame, files: DataFrame) -> DataFrame:
    """``sales_by_city_year`` over the lines of every file that is not a redelivery."""
    redelivered = sales_file_redeliveries(lines, files).select("file_name")
    kept = lines.join(redelivered, "file_name", "left_anti")
    return sales_by_city_year(parse_sales(kept))
