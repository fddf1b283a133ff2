"""Language of a text, seen as a mixture of languages.

A text's letter trigrams are drawn from the languages' own distributions. Expectation maximisation finds the
proportions that explain them best; another language is admitted only where it raises the
likelihood by more than a penalty, so that chance likenesses don't make a text bilingual.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.sources.tables import load_table

#: Trigrams are counted in 2**BITS buckets; the model holds a number for each bucket and language.
BITS = 15
#: Shares are final when none changes by more than this in a round.
SETTLED = 1e-4
#: What another language must add to the log likelihood, times the log of the text's trigrams.
PENALTY = 4.0
UNKNOWN = "und"
#: Least share of a text's main language for the text to be kept.
MIN_SHARE = 0.5
NOT_LETTERS = np.array([not chr(i).isalpha() for i in range(128)])


def trigrams(text: str) -> np.ndarray:
    """Buckets of a text's trigrams, in lower case, with one mark for whatever isn't a letter."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    codes[(codes < 128) & NOT_LETTERS[np.minimum(codes, 127)]] = 32
    mixed = (codes[:-2] * np.uint64(0x1F123BB5) + codes[1:-1] * np.uint64(0x5F356495) + codes[2:]) * np.uint64(0x9E3779B97F4A7C15)
    kept = (codes[:-2] != 32) | (codes[1:-1] != 32) | (codes[2:] != 32)
    return (mixed >> np.uint64(64 - BITS)).astype(np.int64)[kept]


def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Trigram counts (lang, bucket, n) of a partition's rows (text, lang)."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, lang in zip(batch["text"], batch["lang"]):
            total = totals.setdefault(lang, np.zeros(1 << BITS, np.int64))
            total += np.bincount(trigrams(text), minlength=1 << BITS)
    for lang, total in totals.items():
        bucket = np.flatnonzero(total)
        yield pd.DataFrame({"lang": lang, "bucket": bucket, "n": total[bucket]})


def trained(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages of ``labelled`` (text, lang) and the probability of each bucket in each.

    All rows count, but those with a NULL. The model's size depends on the languages alone.
    """
    rows = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    counts = rows.mapInPandas(counted, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    langs = sorted(set(counts["lang"].to_pylist()))
    table = np.full((1 << BITS, len(langs)), 0.5)
    place = {lang: i for i, lang in enumerate(langs)}
    table[counts["bucket"].to_numpy(), [place[x] for x in counts["lang"].to_pylist()]] += counts["n"].to_numpy()
    return langs, table / table.sum(axis=0)


def proportions(chances: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
    """Shares of the languages (columns of ``chances``) by expectation maximisation, and the log likelihood."""
    shares = np.full(chances.shape[1], 1 / chances.shape[1])
    change = 1.0
    while change > SETTLED:
        new = shares * ((counts / (chances @ shares)) @ chances) / counts.sum()
        change, shares = np.abs(new - shares).max(), new
    return shares, float(counts @ np.log(chances @ shares))


def mixture(text: str | None, model: np.ndarray) -> dict[int, float]:
    """Shares of the languages found in a text, by column of the model; none for NULL or a text without letters.

    Trigrams overlap, so each letter is seen three times; the likelihood is divided by as much.
    """
    if not text or not model.shape[1] or not any(map(str.isalpha, text)):
        return {}
    buckets, counts = np.unique(trigrams(text), return_counts=True)
    chances = model[buckets]
    alone = counts @ np.log(chances)
    chosen, shares, best = [int(alone.argmax())], np.ones(1), float(alone.max())
    while len(chosen) < model.shape[1]:
        # The candidate that explains best what the chosen ones don't.
        gain = (counts / (chances[:, chosen] @ shares)) @ chances
        gain[chosen] = -np.inf
        wider = [*chosen, int(gain.argmax())]
        new, likelihood = proportions(chances[:, wider], counts)
        if (likelihood - best) / 3 <= PENALTY * np.log(counts.sum() + 1):
            break
        chosen, shares, best = wider, new, likelihood
    return dict(zip(chosen, shares.tolist()))


def language(text: Column, langs: list[str], model: np.ndarray) -> Column:
    """Struct (lang, share) of a text's main language; (``und``, 0) where it can't be told."""
    model = model.astype(np.float64)

    @F.pandas_udf("lang string, share double")
    def of(texts: pd.Series) -> pd.DataFrame:
        found = [mixture(t, model) for t in texts]
        tops = [max(f, key=f.get) if f else None for f in found]
        return pd.DataFrame({"lang": [UNKNOWN if t is None else langs[t] for t in tops], "share": [0.0 if t is None else min(1.0, f[t]) for t, f in zip(tops, found)]})

    return of(text)


def held_out() -> Column:
    """A third of the documents, chosen by doc_id, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def in_known_language(documents: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """``documents`` (doc_id, text, lang, more) in which one language has at least ``min_share``.

    Rejects NULL texts, texts without a letter and even mixtures. Learns from the documents' own labels; if there
    are none, no language is known and nothing is kept.
    """
    found = language(F.col("text"), *trained(documents.where(~held_out())))
    rows = documents.select(F.struct("*").alias("row"), found.alias("found"))
    return rows.where((F.col("found.lang") != UNKNOWN) & (F.col("found.share") >= min_share)).select("row.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document: doc_id, held_out, lang_pred, score (the language's share of the text)."""
    documents = load_table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = language(F.col("text"), *trained(documents.where(~held_out())))
    rows = documents.select("doc_id", held_out().alias("held_out"), found.alias("found"))
    return rows.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.share").alias("score"))


# Ship this module's code with its functions, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
