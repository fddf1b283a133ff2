"""Connected components of a graph given as a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.sources.storage import fresh_output_dir, write_table


def _stars(spark, links: DataFrame, label: str) -> tuple[DataFrame, tuple]:
    stored = write_table(links.where("a <> b").distinct(), fresh_output_dir(spark, label))
    return stored, tuple(stored.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def components(links: DataFrame) -> DataFrame:
    """For ``links`` (a, b) return (a, b) with ``b`` the smallest member of ``a``'s component, smallest members left out.

    Each round links every node's larger neighbours to its smallest one, then its smaller neighbours
    likewise; both keep components as they are, and paths shorten exponentially. Rounds are stored, so
    lineage stays short, and end when nothing changes. Links may repeat or be in either direction.
    """
    spark = links.sparkSession
    stars, state = _stars(spark, links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "links")
    while True:
        # Larger neighbours of each node go to its smallest neighbour, or to itself.
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large, _ = _stars(spark, large, "large-stars")
        # The node and its smaller neighbours go to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars, new = _stars(spark, small.unionByName(least.select("a", F.col("least").alias("b"))), "small-stars")
        if new == state:
            return stars
        state = new
