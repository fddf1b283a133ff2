"""Turn documents into fill-in-the-middle examples: prefix and suffix are given, and the middle comes last.

A text is matched once, whole, as a repetition of units. The match keeps the end of every repetition, which gives the
number of units and both places to cut at.
"""

from __future__ import annotations

import sys

import pandas as pd
import regex
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.sources.tables import load_table

#: One code point, line feeds included.
CODE_POINT = "(?s:.)"
#: Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
SEED = 1
#: Percent of documents that are rearranged, and percent of these whose suffix comes first.
REARRANGED, SUFFIX_FIRST = 90, 20

ARRANGEMENT = "n long, form string, prefix string, middle string, output string"


def arranged(text: str, digest: str, unit: regex.Pattern, marks: tuple[str, str, str]) -> tuple:
    """(units, form, prefix, middle, output) of one text; ``digest`` is a hex number that makes its choices."""
    found = unit.fullmatch(text)
    if found is None:
        return None, "plain", None, None, text
    ends = found.ends(1)
    n = len(ends)
    one, other, plain, first = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
    if n == 0 or plain % 100 >= REARRANGED or any(mark in text for mark in marks):
        return n, "plain", None, None, text
    start, end = (ends[units - 1] if units else 0 for units in sorted((one % (n + 1), other % (n + 1))))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    p, s, m = marks
    if first % 100 < SUFFIX_FIRST:
        return n, "spm", prefix, middle, f"{s}{suffix}{p}{prefix}{m}{middle}"
    return n, "psm", prefix, middle, f"{p}{prefix}{s}{suffix}{m}{middle}"


def arrangement(text: Column, key: Column, unit: str = CODE_POINT, marks: tuple[str, str, str] = MARKS, seed: int = SEED) -> Column:
    """A text cut in three and put together again, as a struct (n, form, prefix, middle, output).

    ``form`` is 'psm' or 'spm', the order of prefix, suffix and middle in ``output``, or 'plain' for a text left as it is:
    an empty or NULL one, one that holds a mark, and the share that isn't rearranged. ``seed`` and ``key`` alone decide
    the choices, so reruns agree and rows of one key are cut alike. ``unit`` is a pattern for what may not be cut,
    such as a word with the space after it; a text that isn't made of such units is plain, with NULL for ``n``.
    Matching takes about 160 bytes for each unit of the longest text.
    """
    if any(not mark or mark[0] in other[1:] for mark in marks for other in marks) or len(set(marks)) < 3:
        raise ValueError("marks must differ, and the first character of each may only stand at the start of marks")
    units = regex.compile(f"({unit})*")

    @F.pandas_udf(ARRANGEMENT)
    def arrange(texts: pd.Series, digests: pd.Series) -> pd.DataFrame:
        rows = [arranged(text, digest, units, marks) for text, digest in zip(texts, digests)]
        frame = pd.DataFrame(rows, columns=["n", "form", "prefix", "middle", "output"])
        return frame.astype({"n": "Int64"})

    chosen = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return arrange(F.coalesce(text, F.lit("")), chosen)


def restored(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that ``arrangement`` made ``output`` of."""
    p, s, m = marks

    def between(first: str, second: str) -> Column:
        """Output without its first mark, split at the two others and put in text order."""
        body = F.substr(output, F.lit(len(first) + 1))
        head = F.substring_index(body, second, 1)
        tail = F.substr(body, F.length(head) + len(second) + 1)
        last = F.substring_index(tail, m, 1)
        middle = F.substr(tail, F.length(last) + len(m) + 1)
        return F.concat(head, middle, last) if first == p else F.concat(last, middle, head)

    return F.when(form == "psm", between(p, s)).when(form == "spm", between(s, p)).otherwise(output)


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's form, lengths of its parts, and digests of its example and of the text rebuilt from that."""
    documents = load_table(spark, folder, "documents")
    rows = documents.select("doc_id", arrangement(F.col("text"), F.col("doc_id")).alias("x")).select("doc_id", "x.*")
    return rows.select(
        "doc_id", "n", "form",
        F.length("prefix").cast("long").alias("prefix_chars"), F.length("middle").cast("long").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


# Workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
