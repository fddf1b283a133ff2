"""Rank documents for a set of questions by the words they share.

Scores are products of two matrices: how much each question weighs a term, and what a document's use of the term is worth. Both
are cut into tiles that fit in memory and multiplied as float64. Every sum within a tile stays below
2^53, so it is exact, and tiles are added up as integers. Each task keeps only the best documents for each question.
"""

from __future__ import annotations

import math
import sys
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.sources.storage import fresh_output_dir, write_table
from feedlens.sources.tables import load_table

#: A term: ASCII letters and digits and all characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: For each byte of a text in UTF-8: its lower-case form if it belongs to a term, else a space.
TERM_BYTES = bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)).lower()
#: Terms of all questions that one pass over the documents serves, about.
PASS_TERMS = 500_000
#: Questions, terms and documents of a tile.
TILE_ITEMS, TILE_TERMS, TILE_DOCUMENTS = 256, 2048, 512
#: What a term is worth in a document is below this.
MOST_WORTH = 1_000_000
#: Greatest weight in a tile: with it, no sum reaches 2^53.
MOST_WEIGHT = (1 << 53) // (TILE_TERMS * MOST_WORTH)
#: Groups of tasks whose best documents are ranked before the last ranking.
RANKED_APART = 1024


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


def item_terms(items: DataFrame) -> DataFrame:
    """How often each term occurs in each item: (item_id, term, n), with ``item`` from 0 on and its ``pass``.

    Rows of one item_id are one item with the terms of its different texts. Items without a term have no row.
    """
    lowered = F.translate("text", UPPER, LOWER)
    words = items.select("item_id", "text").distinct().select("item_id", F.explode(F.regexp_extract_all(lowered, F.lit(TERM), F.lit(0))).alias("term"))
    counted = words.groupBy("item_id", "term").agg(F.count(F.lit(1)).alias("n"))
    passes = counted.count() // PASS_TERMS + 1
    return write_table(counted.withColumn("pass", F.pmod(F.xxhash64("item_id"), F.lit(passes))), fresh_output_dir(items.sparkSession, "item-terms"))


def term_statistics(texts: DataFrame, vocabulary: set[bytes]) -> dict[bytes | None, tuple[int, int]]:
    """Documents that hold each term of the vocabulary, and under None: documents with a term, and all their terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, documents, length = Counter(), 0, 0
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                found = terms_of(text.as_py() or b"")
                documents += bool(found)
                length += len(found)
                held.update(vocabulary.intersection(found))
        terms = list(held)
        yield pa.RecordBatch.from_pydict(
            {"term": pa.array([None, *terms], pa.binary()), "df": pa.array([documents, *(held[t] for t in terms)], pa.int64()), "terms": pa.array([length, *(0 for _ in terms)], pa.int64())}
        )

    parts = texts.select("text").mapInArrow(count, "term binary, df long, terms long")
    sums = parts.groupBy("term").agg(F.sum("df").alias("df"), F.sum("terms").alias("terms")).collect()
    return {row["term"] and bytes(row["term"]): (row["df"], row["terms"]) for row in sums}


class Tile:
    """The weights of some items over the terms that they hold, and their best documents so far."""

    def __init__(self, first: int, count: int, item: np.ndarray, term: np.ndarray, weight: np.ndarray, vocabulary: int, k: int):
        self.first, self.count, self.k = first, count, k
        held, column = np.unique(term, return_inverse=True)
        order = np.argsort(column, kind="stable")
        self.item, self.column, self.weight = item[order] - first, column[order], weight[order]
        self.width = len(held)
        self.column_of = np.full(vocabulary, -1, np.int32)
        self.column_of[held] = np.arange(len(held))
        # (item, score, document), and for each item the score of its k-th best.
        self.best = np.zeros((3, 0), np.int64)
        self.least = np.ones(count, np.int64)

    def add(self, ids: np.ndarray, document: np.ndarray, term: np.ndarray, worth: np.ndarray) -> None:
        """Score documents given by (document, term, worth) and keep the best; ties go to the lower id."""
        column = self.column_of[term]
        known = column >= 0
        document, column, worth = document[known], column[known], worth[known]
        scores = np.zeros((self.count, len(ids)), np.int64)
        for start in range(0, self.width, TILE_TERMS):
            width = min(TILE_TERMS, self.width - start)
            inside = (column >= start) & (column < start + width)
            if not inside.any():
                continue
            worths = np.zeros((width, len(ids)))
            worths[column[inside] - start, document[inside]] = worth[inside]
            own = slice(*np.searchsorted(self.column, [start, start + width]))
            left = self.weight[own].copy()
            while left.any():
                part = np.minimum(left, MOST_WEIGHT)
                weights = np.zeros((self.count, width))
                weights[self.item[own], self.column[own] - start] = part
                scores += (weights @ worths).astype(np.int64)
                left -= part
        item, place = np.nonzero(scores >= self.least[:, None])
        best = np.concatenate([self.best, [item, scores[item, place], ids[place]]], axis=1)
        best = best[:, np.lexsort((best[2], -best[1], best[0]))]
        rank = np.arange(best.shape[1]) - np.searchsorted(best[0], best[0])
        self.best = best[:, rank < self.k]
        full = self.best[:, rank[rank < self.k] == self.k - 1]
        self.least[full[0]] = full[1]


def ranking(entries: list[tuple[int, bytes, int]], statistics: dict[bytes | None, tuple[int, int]], k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function from batches (doc_id, text) to the ``k`` best documents (item, doc_id, score) of each item.

    ``entries`` are (item, term, times it occurs), with items numbered from 0 on.
    """
    documents, length = statistics[None]
    terms = sorted({term for _, term, _ in entries if term in statistics})
    number = {term: i for i, term in enumerate(terms)}
    weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * statistics[t][0] + 1))) for t in terms}
    known = np.array([(i, number[t], n * weight[t]) for i, t, n in entries if t in number], np.int64).reshape(-1, 3)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = []
        for first in range(0, int(known[:, 0].max(initial=-1)) + 1, TILE_ITEMS):
            own = known[(known[:, 0] >= first) & (known[:, 0] < first + TILE_ITEMS)]
            if len(own):
                tiles.append(Tile(first, TILE_ITEMS, own[:, 0], own[:, 1], own[:, 2], len(terms), k))
        for batch in batches:
            for start in range(0, batch.num_rows, TILE_DOCUMENTS):
                score(batch.slice(start, TILE_DOCUMENTS), tiles)
        for tile in tiles:
            yield pa.RecordBatch.from_arrays([pa.array(tile.best[0] + tile.first), pa.array(tile.best[2]), pa.array(tile.best[1])], ["item", "doc_id", "score"])

    def score(batch: pa.RecordBatch, tiles: list[Tile]) -> None:
        ids, place, term, times, size = [], [], [], [], []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
            found = terms_of(text.as_py() or b"")
            held = {number[t]: n for t, n in Counter(found).items() if t in number}
            if held and doc_id is not None:
                place += [len(ids)] * len(held)
                term += held
                times += held.values()
                size += [len(found)] * len(held)
                ids.append(doc_id)
        if ids:
            n, tf = np.array(size, np.int64), np.array(times, np.int64)
            m = 75 + 25 * n * documents // length
            worth = 1_000_000_000 * tf // (1000 * tf + 12 * m)
            for tile in tiles:
                tile.add(np.array(ids, np.int64), np.array(place), np.array(term), worth)

    return rank


def best_documents(documents: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents (doc_id, text) that score highest for each item (item_id, text): item_id, rank, doc_id, score.

    Terms are compared in lower case. Rare terms weigh more, and a term counts for less in a longer document and
    with each repetition. Only scores above 0 are listed; equal ones are ranked by doc_id. Repeated documents are ranked
    each; those with a NULL id count in the statistics but aren't ranked. NULL and empty texts have no term.

    Documents are read twice for every ``PASS_TERMS`` terms of items: to count terms, and to score.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", "text")
    asked = item_terms(items)
    ranked = spark.createDataFrame([], f"item_id {items.schema['item_id'].dataType.simpleString()}, doc_id long, score long, part int")
    for (number,) in asked.select("pass").distinct().collect():
        rows = asked.where(F.col("pass") == number).collect()
        item_ids = sorted({row["item_id"] for row in rows}, key=lambda x: (x is None, x))
        item_of = {item_id: i for i, item_id in enumerate(item_ids)}
        entries = [(item_of[row["item_id"]], row["term"].encode(), row["n"]) for row in rows]
        statistics = term_statistics(texts, {term for _, term, _ in entries})
        found = texts.mapInArrow(ranking(entries, statistics, k), "item long, doc_id long, score long").withColumn("part", F.spark_partition_id() % RANKED_APART)
        names = spark.createDataFrame(list(enumerate(item_ids)), f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
        ranked = ranked.unionByName(found.join(names, "item").drop("item"))
    order = [F.desc("score"), F.asc("doc_id")]
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("item_id", "part").orderBy(*order))).where(F.col("rank") <= k)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order))).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def benchmark_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that answer each benchmark item best."""
    return best_documents(load_table(spark, folder, "documents"), load_table(spark, folder, "benchmark"))


# Workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
