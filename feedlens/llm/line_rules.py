"""Quality rules that clean a text line by line before they judge it.

Lines that are navigation, boilerplate or carry no proper punctuation are removed. A document is
rejected if that takes too much of its text, or if it is very short or repeats itself throughout.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.words import ASCII_SPACE, WORD, without, words
from feedlens.sources.tables import load_table

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
#: Most percent of words that may stand in repeated three-word windows.
MAX_REPEATED = 50
#: Least percent of words that the line rules must leave.
MIN_KEPT = 50
#: Lines under this many words need a closing mark: else they are headings, buttons or menus.
SHORT_LINE = 8
CLOSED = r"[.!?:;…。！？][)\]}\"'”’»]*\s*$"
#: Runs of symbols or repeated marks, as in words dressed up with them.
DECORATION = r"[#*$%&<>=~^_!?]{2,}"
SEPARATOR = "[|»›•·]"
#: Only lines of fewer words can be notices: a longer one that names a policy is about it.
NOTICE = 40
#: Phrases of page furniture and notices, in lower case.
BOILERPLATE = (
    "all rights reserved", "licensed under", "terms of use", "terms of service", "privacy policy", "cookie policy", "cookie settings",
    "accept cookies", "uses cookies", "use cookies", "enable javascript", "click here", "sign up now", "subscribe to our", "share this page",
)


def lines_with_words(text: Column) -> Column:
    """The lines (split at line feeds) that hold a word, as structs (line, n: its words); an empty array for NULL."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    return F.filter(F.transform(lines, lambda line: F.struct(line.alias("line"), F.regexp_count(line, F.lit(WORD)).alias("n"))), lambda x: x["n"] > 0)


def good_line(line: Column, n: Column) -> Column:
    """Whether a line of ``n`` words passes the rules for navigation, punctuation and boilerplate."""
    navigation = F.regexp_count(line, F.lit(SEPARATOR)) * 6 >= F.greatest(n, F.lit(12))
    decorated = F.regexp_count(line, F.lit(DECORATION)) * 4 > n
    unclosed = (n < SHORT_LINE) & ~line.rlike(CLOSED)
    lowered = F.lower(line)
    notice = reduce(Column.__or__, [F.contains(lowered, F.lit(phrase)) for phrase in BOILERPLATE])
    return ~(unclosed | navigation | decorated | (notice & (n < NOTICE)))


def window_at(place: Column) -> list[Column]:
    """The three of ``words`` from ``place`` on."""
    return [F.get("words", place), F.get("words", place + 1), F.get("words", place + 2)]


def with_repeated_words(rows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: how many of ``words`` stand in a three-word window that occurs twice or more.

    Each window becomes one number, its hash with the window's place in the low bits. Sorting puts equal
    windows side by side, where their words are compared, so the work grows little faster than the text
    however often windows repeat.
    """
    count = F.size("words") - 2
    none = F.array().cast("array<int>")
    rows = rows.withColumn("_places", F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(F.size("words").cast("long")))) - 1)
    numbers = F.transform(
        F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(none),
        lambda i: F.xxhash64(*window_at(i)).bitwiseAND(F.bitwise_not("_places")).bitwiseOR(i.cast("long")),
    )
    rows = rows.withColumn("_windows", F.sort_array(numbers))
    neighbours = F.when(count > 1, F.sequence(F.lit(0), count - 2)).otherwise(none)
    alike = F.filter(neighbours, lambda i: F.get("_windows", i).bitwiseXOR(F.get("_windows", i + 1)).bitwiseAND(F.bitwise_not("_places")) == 0)
    rows = rows.withColumn("_pairs", F.transform(alike, lambda i: F.array(*[F.get("_windows", k).bitwiseAND(F.col("_places")).cast("int") for k in (i, i + 1)])))
    same = F.filter("_pairs", lambda p: F.array(*window_at(F.get(p, F.lit(0)))) == F.array(*window_at(F.get(p, F.lit(1)))))
    covered = F.flatten(F.transform(F.array_distinct(F.flatten(same)), lambda at: F.array(at, at + 1, at + 2)))
    return rows.withColumn("n_repeat_words", F.size(F.array_distinct(covered)).cast("long")).drop("_places", "_windows", "_pairs")


def judged(documents: DataFrame) -> DataFrame:
    """Add ``clean_text``, the measures behind the verdict, ``base_failed`` and ``kept`` to every row.

    A NULL or empty text has no words and fails. Each row is judged alone, so repeated rows get the same
    verdict; columns of the added names are replaced.
    """
    text = F.col("text")
    rows = documents.withColumns({"words": words(text), "_lines": lines_with_words(text)})
    rows = rows.withColumn("_good", F.filter("_lines", lambda x: good_line(x["line"], x["n"])))
    rows = rows.withColumns(
        {
            "n_words": F.size("words").cast("long"),
            "word_chars": F.coalesce(F.length(without(text, ASCII_SPACE)), F.lit(0)).cast("long"),
            "n_symbols": F.coalesce(F.regexp_count(text, F.lit(f"[{SYMBOLS}]")), F.lit(0)).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines.line"))).cast("long"),
            "kept_words": F.aggregate("_good", F.lit(0).cast("long"), lambda total, x: total + x["n"]),
            "clean_text": F.when(text.isNotNull(), F.array_join("_good.line", "\n")),
        }
    )
    rows = with_repeated_words(rows.drop("_lines", "_good")).drop("words")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed)
    return rows.withColumn("kept", ~failed & (100 * F.col("kept_words") >= MIN_KEPT * F.col("n_words")))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document, without its text."""
    return judged(load_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "kept_words"
    )
