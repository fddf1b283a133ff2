"""Credit misspelt cities to the city that was meant.

A rare spelling is a misspelling of a far more frequent one a letter or two away. Such pairs are found by an index instead of
comparing all spellings: of a few pieces of a word, one survives any two edits, and it moves by two places at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.sales_fields import UNKNOWN_CITY
from feedlens.functions.text import fold_fully_udf
from feedlens.sources.storage import materialize

#: A spelling may misspell another only if that one has at least this many times its rows.
MORE_FREQUENT = 20
#: Most edits in a spelling, and in one of fewer than ``SHORT`` characters.
EDITS, SHORT_EDITS, SHORT = 2, 1, 6


def piece(k: Column, length: Column) -> tuple[Column, Column]:
    """Start (from 0) and length of the k-th piece of a word of ``length`` characters, which has 3 pieces, or 2 if short."""
    pieces = piece_count(length)
    start = F.floor(k * length / pieces)
    return start, F.floor((k + 1) * length / pieces) - start


def piece_count(length: Column) -> Column:
    return F.when(length >= SHORT - EDITS, F.lit(EDITS + 1)).otherwise(F.lit(SHORT_EDITS + 1))


def _key(length: Column, k: Column, text: Column) -> Column:
    return F.struct(length.cast("int").alias("length"), k.cast("int").alias("piece"), F.xxhash64(text).alias("text"))


def misspellings(spellings: DataFrame) -> DataFrame:
    """Pairs (spelling, meant) among distinct ``spellings`` (spelling, lines).

    A spelling's ``meant`` has at least ``MORE_FREQUENT`` times its lines and lies within ``EDITS`` inserted, removed or
    replaced characters. Of several, the one with the fewest edits is taken, then the most lines, then the smaller bytes.
    """
    words = spellings.where(F.col("spelling") != UNKNOWN_CITY.lower()).withColumn("n", F.length("spelling"))
    n = F.col("n")

    def own(k: Column) -> Column:
        start, size = piece(k, n)
        return _key(n, k, F.substr("spelling", (start + 1).cast("int"), size.cast("int")))

    indexed = words.where(F.col("lines") >= MORE_FREQUENT).select(
        F.col("spelling").alias("meant"), F.col("lines").alias("meant_lines"), F.explode(F.transform(F.sequence(F.lit(0), piece_count(n) - 1), own)).alias("key")
    )
    edits = F.when(n < SHORT, F.lit(SHORT_EDITS)).otherwise(F.lit(EDITS))

    def at(length: Column, k: Column, shift: Column) -> Column:
        start, size = piece(k, length)
        fits = (start + shift >= 0) & (start + shift + size <= n)
        return F.when(fits, _key(length, k, F.substr("spelling", (start + shift + 1).cast("int"), size.cast("int"))))

    def of_length(length: Column) -> Column:
        shifts = F.sequence(-edits, edits)
        return F.flatten(F.transform(F.sequence(F.lit(0), piece_count(length) - 1), lambda k: F.transform(shifts, lambda shift: at(length, k, shift))))

    lookups = F.array_distinct(F.flatten(F.transform(F.sequence(F.greatest(n - edits, F.lit(1)), n + edits), of_length)))
    asked = words.select("spelling", "lines", edits.alias("edits"), F.explode(lookups).alias("key")).where("key IS NOT NULL")
    near = asked.join(indexed, "key").where(F.col("meant_lines") >= MORE_FREQUENT * F.col("lines"))
    near = near.withColumn("distance", F.levenshtein("spelling", "meant", EDITS)).where(F.col("distance").between(0, F.col("edits")))
    best = near.groupBy("spelling").agg(F.min(F.struct("distance", -F.col("meant_lines"), "meant")).alias("best"))
    return best.select("spelling", F.col("best.meant").alias("meant"))


def to_the_end(links: DataFrame) -> DataFrame:
    """``misspellings`` followed to a spelling that misspells none.

    Every step leads to ``MORE_FREQUENT`` times as many lines, and every round doubles the steps taken at once, so a few rounds do.
    """
    links = materialize(links)
    while True:
        onward = links.select(F.col("spelling").alias("meant"), F.col("meant").alias("further"))
        if links.join(onward, "meant", "left_semi").isEmpty():
            return links
        links = materialize(links.join(onward, "meant", "left").select("spelling", F.coalesce("further", "meant").alias("meant")))


def sales_by_intended_city(sales: DataFrame) -> DataFrame:
    """Total sales per city after merging case, Unicode forms and misspellings.

    Columns: city, spellings (distinct ones), lines, corrected (lines spelt otherwise) and total. Every line counts once. Lines
    without a city stay under 'unknown'. Sales are summed per spelling before anything else, so a city with a
    third of all lines is one row from then on.
    """
    exact = sales.groupBy("city").agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("total"))
    folded = exact.groupBy(fold_fully_udf("city").alias("spelling")).agg(F.sum("lines").alias("lines"), F.sum("total").alias("total"))
    spellings = materialize(folded)
    meant = to_the_end(misspellings(spellings.select("spelling", "lines")))
    credited = spellings.join(meant, "spelling", "left").withColumn("city", F.coalesce("meant", "spelling"))
    return credited.groupBy("city").agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("lines").alias("lines"),
        F.coalesce(F.sum(F.when(F.col("spelling") != F.col("city"), F.col("lines"))), F.lit(0)).cast("long").alias("corrected"), F.sum("total").alias("total"),
    )
