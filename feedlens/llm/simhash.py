"""Near duplicates by SimHash fingerprints and a hierarchical index in Gray order.

A text's fingerprint has 64 bits; texts that share most word shingles differ in few of them. To find all
pairs within ``max_bits`` bits, fingerprints are first dealt to buckets: of the fingerprint's
``max_bits + 2`` bands at least two are equal in such a pair, so both meet in the bucket of these two. Within
a bucket the fingerprints are sorted by their rank in the Gray code, which puts similar ones side by side. A tree over
that order keeps in each node the bits that all fingerprints below share; a search adds up
differences from the root down and drops a whole group once they exceed ``max_bits``.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.components import components
from feedlens.sources.storage import fresh_output_dir, write_table
from feedlens.sources.tables import load_table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Fingerprints of a bucket that one task holds; larger buckets are searched in pieces, two at a time.
PIECE = 200_000
FANOUT = 8
#: Pairs of a fingerprint and a node that a search holds at once.
FRONTIER = 2_000_000
BUCKET = ["band", "key", "piece", "other"]
BYTES_LOW = np.uint64(0x0101010101010101)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles (A-Z lowered, repeats counted), as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' hashes. Fewer words than a shingle has
    count as one shingle; NULL and texts without a word give 0.
    """
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    last = ends[min(shingle_words, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter([digest(joined[a:b], SEED) for a, b in zip(starts, last)], np.uint64, len(last))
    counts = np.zeros((8, 8), np.int64)  # [bit within a byte, byte]: eight bytes are counted at once, up to 255 hashes
    cuts = np.arange(0, len(hashes), 255)
    for bit in range(8):
        counts[bit] = np.add.reduceat((hashes >> np.uint64(bit)) & BYTES_LOW, cuts).view(np.uint8).reshape(-1, 8).sum(axis=0)
    bits = (2 * counts.T > len(hashes)).ravel()
    return int(np.packbits(bits, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``fingerprint`` of a text column, in Arrow batches."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def gray_rank(code: Column) -> Column:
    """Position of a 64-bit code in the Gray sequence (bits as a signed long)."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


def band_masks(max_bits: int) -> list[int]:
    """Signed 64-bit masks of every two of ``max_bits + 2`` bands: a pair within ``max_bits`` bits agrees on one mask at least."""
    edges = [round(i * 64 / (max_bits + 2)) for i in range(max_bits + 3)]
    bands = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in (a | b for a, b in combinations(bands, 2))]


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the components of each a and b; ``root`` names each entry's component by its first entry."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        np.minimum.at(root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while not np.array_equal(up := root[root], root):
            root = up


def index_levels(groups: np.ndarray, codes: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray], list[np.ndarray], list[np.ndarray]]:
    """The tree over ``codes`` (in Gray order within ascending ``groups``), from the codes up to one root per group.

    Per level: the bits that all codes below a node share and its parent doesn't, their values, the
    node's first code, and where its children begin (one entry more than nodes; none for the codes).
    """
    shared, value, first, children = [np.full(len(codes), ~np.uint64(0))], [codes], [np.arange(len(codes))], []
    while True:
        begins = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1])))
        if len(begins) == len(groups):
            return shared, value, first, children
        place = np.arange(len(groups)) - np.repeat(begins, np.diff(np.append(begins, len(groups))))
        starts = np.flatnonzero(place % FANOUT == 0)
        ones = np.bitwise_and.reduceat(value[-1] & shared[-1], starts)
        zeros = np.bitwise_and.reduceat(~value[-1] & shared[-1], starts)
        bounds = np.append(starts, len(groups))
        shared[-1] = shared[-1] & ~np.repeat(ones | zeros, np.diff(bounds))
        shared.append(ones | zeros)
        value.append(ones)
        first.append(first[-1][starts])
        children.append(bounds)
        groups = groups[starts]


def linked(groups: np.ndarray, codes: np.ndarray, max_bits: int) -> np.ndarray:
    """For each code the first entry of its group that it is linked to, directly or through others.

    ``groups`` is ascending and ``codes`` (uint64) are in Gray order within a group. Codes are searched
    in growing portions; groups of codes already linked to the one that asks are left out.
    """
    shared, value, first, children = index_levels(groups, codes)
    tops = np.searchsorted(groups[first[-1]], groups)
    root = np.arange(len(codes))
    begin, step = 0, 64
    while begin < len(codes):
        asked = np.arange(begin, min(len(codes), begin + step))
        begin, step = begin + step, min(2 * step, 1 << 16)
        lows, highs = zip(*[(np.minimum.reduceat(root, f), np.maximum.reduceat(root, f)) for f in first])
        known = [np.where(low == high, low, -1) for low, high in zip(lows, highs)]  # a node's component, if it has only one
        node = tops[asked]
        apart = np.bitwise_count((codes[asked] ^ value[-1][node]) & shared[-1][node]).astype(np.int64)
        todo = [(len(children), asked, node, apart)]
        while todo:
            level, asked, node, apart = todo.pop()
            if level == 0:
                root = _merge(root, asked, node)
                continue
            if len(node) > FRONTIER // FANOUT:
                half = len(node) // 2
                todo += [(level, asked[part], node[part], apart[part]) for part in (slice(half), slice(half, None))]
                continue
            low = children[level - 1][node]
            count = children[level - 1][node + 1] - low
            asked, apart = np.repeat(asked, count), np.repeat(apart, count)
            node = np.arange(len(asked)) + np.repeat(low - np.cumsum(count) + count, count)
            apart = apart + np.bitwise_count((codes[asked] ^ value[level - 1][node]) & shared[level - 1][node])
            near = (apart <= max_bits) & (known[level - 1][node] != root[asked])
            todo.append((level - 1, asked[near], node[near], apart[near]))
    return root


def bucket_links(batches: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Links (a, b) between fingerprints, from rows (bucket columns, code) sorted by bucket and Gray rank.

    Each fingerprint gets at most one link for each bucket, to the first one of its component there.
    """
    rest = None
    for batch in chain(batches, [None]):
        rows = pd.concat([x for x in (rest, batch) if x is not None] or [pd.DataFrame()], ignore_index=True)
        if rows.empty:
            continue
        keys = rows[BUCKET].to_numpy()
        new = np.concatenate(([True], (keys[1:] != keys[:-1]).any(axis=1)))
        whole = len(rows) if batch is None else int(np.flatnonzero(new)[-1])  # the last bucket may go on
        rest = None if batch is None else rows.iloc[whole:]
        groups = np.cumsum(new[:whole])
        several = np.bincount(groups)[groups] > 1 if whole else np.zeros(0, bool)
        if several.any():
            codes = rows["code"].to_numpy()[:whole][several]
            root = linked(groups[several], codes.view(np.uint64), max_bits)
            far = root != np.arange(len(root))
            yield pd.DataFrame({"a": codes[far], "b": codes[root[far]]})


def similar_fingerprints(codes: DataFrame, max_bits: int = MAX_BITS, piece: int = PIECE) -> DataFrame:
    """Links (a, b) that connect all fingerprints of ``codes`` (code, distinct) within ``max_bits`` bits, directly or through others."""
    spark = codes.sparkSession
    pairs = [F.struct(F.lit(i).cast("int").alias("band"), F.col("code").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(band_masks(max_bits))]
    dealt = codes.select("code", F.explode(F.array(*pairs)).alias("at")).select("code", "at.*")
    crowded = dealt.groupBy("band", "key").count().where(F.col("count") > piece)
    crowded = write_table(crowded.withColumn("pieces", F.ceil(F.col("count") / piece).cast("int")).drop("count"), fresh_output_dir(spark, "crowded-buckets"))
    own = F.pmod(F.xxhash64("code"), F.col("pieces")).cast("int")
    placed = dealt.join(crowded, ["band", "key"], "left").withColumn("pieces", F.coalesce("pieces", F.lit(1)))
    placed = placed.withColumn("own", own).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
    placed = placed.select("band", "key", F.least("own", "with").alias("piece"), F.greatest("own", "with").alias("other"), "code")
    ready = placed.repartition(*BUCKET).sortWithinPartitions(*BUCKET, gray_rank(F.col("code")))
    return ready.mapInPandas(lambda batches: bucket_links(batches, max_bits), "a long, b long")


def near_duplicate_groups(rows: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(code, component, first) for every fingerprint of ``rows`` (code, id): ``first`` is the smallest id of its component.

    ``id`` may be a struct; NULL ids count only where a component has no other.
    """
    spark = rows.sparkSession
    codes = write_table(rows.groupBy("code").agg(F.min("id").alias("id")), fresh_output_dir(spark, "fingerprints"))
    stars = components(similar_fingerprints(codes.select("code"), max_bits)).select(F.col("a").alias("code"), F.col("b").alias("root"))
    placed = codes.join(stars, "code", "left").withColumn("component", F.coalesce("root", "code")).drop("root")
    placed = write_table(placed, fresh_output_dir(spark, "fingerprint-components"))
    firsts = placed.groupBy("component").agg(F.min("id").alias("first"))
    return placed.select("code", "component").join(firsts, "component")


def one_of_each_group(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``documents`` (doc_id, text, more) with one document of each group of near duplicates: the one with the smallest doc_id.

    Rows equal in doc_id and text are one document. Texts without a word form a group. A NULL doc_id comes
    after all others. No documents give no documents.
    """
    identity = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id"), F.xxhash64("text").alias("hash"))
    rows = documents.select(identity.alias("id"), fingerprints(F.col("text"), shingle_words).alias("code"))
    rows = write_table(rows, fresh_output_dir(documents.sparkSession, "document-fingerprints"))
    kept = near_duplicate_groups(rows, max_bits).select(F.col("first.doc_id").alias("_id"), F.col("first.hash").alias("_hash")).distinct()
    packed = documents.select("doc_id", F.xxhash64("text").alias("hash"), F.struct("*").alias("row"))
    chosen = packed.join(kept, packed["doc_id"].eqNullSafe(kept["_id"]) & (packed["hash"] == kept["_hash"]), "left_semi")
    return chosen.dropDuplicates(["doc_id", "hash"]).select("row.*")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every document: doc_id, fingerprint (16 hex digits), component_id (smallest doc_id of the group)."""
    documents = load_table(spark, folder, "documents")
    rows = documents.select(F.col("doc_id").alias("id"), fingerprints(F.col("text")).alias("code"))
    rows = write_table(rows, fresh_output_dir(spark, "document-fingerprints"))
    groups = near_duplicate_groups(rows)
    return rows.join(groups, "code").select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), F.col("first").alias("component_id"))


# Ship this module's code with its functions, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
