"""Fingerprints of texts that grow apart with the edits between them: order min-hash.

A text's runs of ``RUN`` tokens are told apart by their occurrence (the first "of the" is another one than the second) and
hashed. Each slot of a fingerprint selects the ``CHOSEN`` least of them in its own order, puts these back into text
order and hashes them together. Two texts agree in a slot only if they share the selected runs and
hold them in the same order, so moved passages count as edits, unlike in a plain min-hash.

The slots' orders are turns of one ring of hashes: a slot starts at its own place of the ring and selects the next hashes.
So one sort serves all slots, and the work per text grows little faster than its length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.ordered import running_totals
from feedlens.llm.words import words
from feedlens.sources.tables import load_table

#: Letters of scripts written without spaces: each is a token by itself. Any other token is a word.
UNSPACED = "([\u0E00-\u109F\u1780-\u17FF\u3040-\u9FFF])"
RUN = 2
CHOSEN = 2
#: Slots of a fingerprint, a power of two.
SLOTS = 64
#: Low bits of a hash that hold a run's place in the text; no text has that many tokens.
PLACE_BITS = 30
PLACES = (1 << PLACE_BITS) - 1


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def placed(digest: Column, place: Column) -> Column:
    """A hash with a place in its low bits."""
    return digest.bitwiseAND(F.lit(~PLACES)).bitwiseOR(place.cast("long"))


def runs(tokens: Column) -> Column:
    """Hashes of all runs of tokens, with places from 1 on, sorted. Fewer tokens than ``RUN`` are one run."""
    count = F.greatest(F.size(tokens) - (RUN - 1), F.least(F.size(tokens), F.lit(1)))
    return F.sort_array(
        F.transform(F.sequence(F.lit(1), count), lambda place: placed(F.xxhash64(*[F.get(tokens, place + (k - 1)) for k in range(RUN)]), place))
    )


def told_apart(found: Column) -> Column:
    """Sorted ``runs``, in which each repetition is hashed again with the number of equal runs before it, sorted."""

    def repeats(i: Column) -> Column:
        """Whether the i-th hash equals the one before it; NULL for the first."""
        return F.get(found, i).bitwiseXOR(F.get(found, i - 1)).bitwiseAND(F.lit(~PLACES)) == 0

    def numbered(again: Column) -> Column:
        """The hashes at the positions ``again``, which repeat their forerunners."""
        seconds = F.filter(again, lambda i: ~F.coalesce(repeats(i - 1), F.lit(False)))
        lasts = F.filter(again, lambda i: ~F.coalesce(repeats(i + 1), F.lit(False)))
        digest = lambda i, before: F.xxhash64(F.get(found, i).bitwiseAND(F.lit(~PLACES)), before)
        group = lambda second, last: F.transform(F.sequence(second, last), lambda i: placed(digest(i, i - second + 1), F.get(found, i).bitwiseAND(F.lit(PLACES))))
        return bound(lasts, lambda ends: F.flatten(F.transform(seconds, lambda second, k: group(second, F.get(ends, k)))))

    firsts = F.filter(found, lambda x, i: ~F.coalesce(repeats(i), F.lit(False)))
    again = F.filter(F.sequence(F.lit(0), F.size(found) - 1), lambda i: F.coalesce(repeats(i), F.lit(False)))
    return bound(again, lambda places: F.when(F.size(places) == 0, found).otherwise(F.sort_array(F.concat(firsts, numbered(places)))))


def slot(ring: Column, start: Column) -> Column:
    """Four hex digits for the ``CHOSEN`` hashes of ``ring`` from ``start`` on, in text order."""
    chosen = [F.get(ring, F.pmod(start + k, F.size(ring))) for k in range(CHOSEN)]
    by_place = [F.shiftleft(x.bitwiseAND(F.lit(PLACES)), 64 - PLACE_BITS).bitwiseOR(F.shiftrightunsigned(x, PLACE_BITS)) for x in chosen]
    hashes = F.transform(F.sort_array(F.array(*by_place)), lambda x: x.bitwiseAND(F.lit((1 << (64 - PLACE_BITS)) - 1)))
    return F.lpad(F.hex(F.xxhash64(hashes).bitwiseAND(F.lit(0xFFFF))), 4, "0")


def slots(ring: Column) -> Column:
    """All slots of a sorted ``ring`` of hashes."""
    span = (1 << 64) // SLOTS
    starts = F.array(*[F.lit(-(1 << 63) + k * span).cast("long") for k in range(SLOTS)])
    # Sorted together with the hashes, the k-th start stands behind k other starts and the hashes below it.
    # No hash has only zeros below its top bits, because places begin at 1.
    marked = F.sort_array(F.concat(ring, starts))
    at = bound(marked, lambda m: F.filter(F.sequence(F.lit(0), F.size(m) - 1), lambda i: F.get(m, i).bitwiseAND(F.lit(span - 1)) == 0))
    return F.array_join(F.transform(at, lambda i, k: slot(ring, i - k)), "")


def fingerprint(text: Column) -> Column:
    """The fingerprint as hex digits, four for each slot. Texts without a token, NULL included, have zeros only."""
    # Only texts with more bytes than characters can hold letters of those scripts.
    spaced = F.when(F.octet_length(text) > F.length(text), F.regexp_replace(text, UNSPACED, " $1 ")).otherwise(text)
    some = lambda t: bound(bound(runs(t), told_apart), slots)
    return F.lower(bound(words(spaced), lambda t: F.when(F.size(t) > 0, some(t)).otherwise(F.lit("0" * 4 * SLOTS))))


def likeness(one: Column, other: Column) -> Column:
    """Share of slots in which two fingerprints agree, from 0 to 1; 1 for equal texts."""
    equal = F.filter(F.sequence(F.lit(0), F.lit(SLOTS - 1)), lambda k: F.substr(one, 4 * k + 1, F.lit(4)) == F.substr(other, 4 * k + 1, F.lit(4)))
    return F.size(equal) / F.lit(float(SLOTS))


def with_next(documents: DataFrame) -> DataFrame:
    """Documents (doc_id, text) with their ``fingerprint``, ``next_fingerprint`` and ``next_text``.

    The next document is that of the next lower id; after the lowest comes the highest. ``next_text`` holds its
    beginning, half as long as the text itself. Rows of one id have the same next document: the one with the least
    fingerprint and text, if the next id has several. No documents give no rows.

    Ids are put in order without the texts. Texts are dealt out by id once, for both joins.
    """
    half = F.floor(F.length(F.coalesce("text", F.lit(""))) / 2).cast("int")
    ids = documents.select("doc_id", half.alias("half")).groupBy("doc_id").agg(F.max("half").alias("half"))
    order = running_totals(ids, [], [F.col("doc_id").desc_nulls_last()], {"place": F.lit(1).cast("long")})
    last = ids.count()
    readers = order.select(F.col("doc_id").alias("reader"), "half", (F.col("place") % last + 1).alias("place"))
    links = order.select(F.col("doc_id").alias("_id"), "place").join(readers, "place").drop("place")
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), fingerprint(F.col("text")).alias("fingerprint"))
    beginnings = (
        texts.join(links, F.col("doc_id").eqNullSafe(F.col("_id")))
        .select("reader", F.struct("fingerprint", F.expr("left(text, half)").alias("text")).alias("next"))
        .groupBy("reader")
        .agg(F.min("next").alias("next"))
    )
    joined = texts.join(beginnings, F.col("doc_id").eqNullSafe(F.col("reader")))
    return joined.select("doc_id", "text", "fingerprint", F.col("next.fingerprint").alias("next_fingerprint"), F.col("next.text").alias("next_text"))


def edit_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """How alike each document is to the next one, and to itself with its last half replaced by that one's beginning."""
    rows = with_next(load_table(spark, folder, "documents").select("doc_id", "text")).withColumn("n_chars", F.length("text").cast("long"))
    edited = F.expr("concat(left(text, cast(n_chars - n_chars div 2 as int)), left(next_text, cast(n_chars div 2 as int)))")
    rows = rows.select("doc_id", "n_chars", "fingerprint", "next_fingerprint", edited.alias("edited"))
    rows = rows.select("*", F.sha2("edited", 256).alias("edited_sha256"), fingerprint(F.col("edited")).alias("edited_fingerprint"))
    return rows.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
