"""Rankings against a plain version that scores every pair."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from feedlens.llm import lexical_search as ls

TERM = re.compile(ls.TERM)
WORDS = "the of river stone éclair naïve x1 42 zebra Zebra wind".split()


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain(documents, items, k):
    counted = [(i, Counter(terms(t))) for i, t in documents]
    n = sum(bool(c) for _, c in counted)
    length = sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    texts = {}
    for i, t in set(items):
        texts.setdefault(i, Counter()).update(terms(t))
    out = set()
    for item, asked in texts.items():
        scored = []
        for i, c in counted:
            if i is None or not c:
                continue
            m = 75 + 25 * sum(c.values()) * n // length
            score = sum(q * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t, q in asked.items() if c[t])
            if score > 0:
                scored.append((-score, i))
        out |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1)}
    return out


def documents():
    made = [(i, " ".join(WORDS[(i * 7 + j * j) % len(WORDS)] for j in range(i % 23))) for i in range(300)]
    return made + [(300, None), (301, "?!"), (None, "zebra zebra"), (302, "stone " * 20000), (5, "river stone")] + [(400, "42 wind")] * 30


ITEMS = [(0, "The river, the STONE"), (1, "42"), (1, "wind"), (1, "wind"), (2, None), (3, "unknown"), (4, "éclair-naïve é"), (5, "zebra " * 400000)]


def ranked(spark, docs, items, k=20):
    d = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    i = spark.createDataFrame(items, "item_id long, text string")
    return [tuple(r) for r in ls.best_documents(d, i, k).collect()]


def test_same_ranking_as_scoring_every_pair(spark):
    got = ranked(spark, documents(), ITEMS)
    assert sorted(got) == sorted(plain(documents(), ITEMS, 20))


def test_tiles_and_passes_change_nothing(spark, monkeypatch):
    for name, size in {"PASS_TERMS": 3, "TILE_ITEMS": 2, "TILE_TERMS": 2, "TILE_DOCUMENTS": 7, "MOST_WEIGHT": 5000}.items():
        monkeypatch.setattr(ls, name, size)
    items = ITEMS[:-1]
    assert sorted(ranked(spark, documents(), items, 3)) == sorted(plain(documents(), items, 3))


@pytest.mark.parametrize("docs,items", [([], ITEMS[:2]), (documents()[:3], []), ([(1, None)], [(1, "a")])])
def test_empty_tables_give_no_rows(spark, docs, items):
    assert ranked(spark, docs, items) == []


def test_no_sum_in_a_tile_reaches_the_limit_of_exact_doubles():
    assert ls.TILE_TERMS * ls.MOST_WORTH * ls.MOST_WEIGHT <= 2**53
