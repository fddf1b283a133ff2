"""Misspelt cities against a plain version that compares all spellings."""

from __future__ import annotations

import random
import unicodedata
from collections import defaultdict

from feedlens.operators.city_spelling import misspellings, sales_by_intended_city
from feedlens.operators.sales import parse_sales
from feedlens.sources.tables import load_table
from tests.compare import assert_same_rows


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def plain_meant(lines: dict[str, int]) -> dict[str, str]:
    meant = {}
    for a, n in lines.items():
        near = []
        for b, m in lines.items():
            if "unknown" not in (a, b) and m >= 20 * n and abs(len(a) - len(b)) <= 2:
                distance = edits(a, b)
                if distance <= (1 if len(a) < 6 else 2):
                    near.append((distance, -m, b.encode(), b))
        if near:
            meant[a] = min(near)[3]
    return meant


def fold(city: str) -> str:
    return unicodedata.normalize("NFC", unicodedata.normalize("NFC", city).lower())


def plain_totals(rows):
    lines, totals = defaultdict(int), defaultdict(float)
    for city, price in rows:
        lines[fold(city)] += 1
        totals[fold(city)] += price
    meant, groups = plain_meant(lines), defaultdict(list)
    for spelling in lines:
        city = spelling
        while city in meant:
            city = meant[city]
        groups[city].append(spelling)
    return [(c, len(g), sum(lines[s] for s in g), sum(lines[s] for s in g if s != c), sum(totals[s] for s in g)) for c, g in groups.items()]


def test_misspellings_like_comparing_all_pairs(spark):
    draw = random.Random(5)
    frequent = ["a", "no", "ulm", "bonn", "paris", "london", "münchen", "san-josé", "saint-étienne", "unknown"]
    lines = {city: 1000 * (i + 1) for i, city in enumerate(frequent)}
    for _ in range(1500):
        letters = list(draw.choice(frequent))
        for _ in range(draw.choice((1, 1, 2, 2, 3))):
            at = draw.randrange(len(letters) + 1)
            match draw.randrange(3):
                case 0:
                    letters.insert(at, draw.choice("abcé𝛼"))
                case 1:
                    del letters[at : at + 1]
                case _:
                    letters[at : at + 1] = draw.choice("xyz")
        if letters:
            lines.setdefault("".join(letters), draw.choice((1, 2, 49, 50, 51, 700)))
    rows = spark.createDataFrame(list(lines.items()), "spelling string, lines long")
    assert {r.spelling: r.meant for r in misspellings(rows).collect()} == plain_meant(lines)


def test_words_of_thousands_of_characters(spark):
    word = "ab" * 1500
    lines = [(word, 100), (word[1:], 5), ("z" + word + "z", 5), ("zzz" + word, 5), (word[:1400] + word[1401:], 6)]
    got = misspellings(spark.createDataFrame(lines, "spelling string, lines long")).collect()
    assert {r.spelling for r in got} == {word[1:], "z" + word + "z"} and {r.meant for r in got} == {word}


def test_totals_like_the_plain_version(spark, sf001):
    lines = load_table(spark, sf001, "sales_feed").unionByName(load_table(spark, sf001, "typed_sales"))
    sales = parse_sales(lines)
    rows = [(r.city, r.price) for r in sales.select("city", "price").collect()]
    got = sales_by_intended_city(sales).collect()
    assert_same_rows(got, plain_totals(rows))
    assert sum(r.lines for r in got) == len(rows) and any(r.corrected for r in got)


def test_a_misspelling_of_a_misspelling_and_forms_of_one_letter(spark):
    made = [("Rosenheim", 8000), ("rosenhaim", 400), ("rosenhbam", 20), ("RSENHBAM", 1), ("ǰava", 3), ("J̌AVA", 2), ("UNKNOWN", 30), ("unknow", 1)]
    sales = spark.createDataFrame([(c, 1.0) for c, n in made for _ in range(n)], "city string, price double")
    want = [("rosenheim", 4, 8421, 421, 8421.0), ("ǰava", 1, 5, 0, 5.0), ("unknown", 1, 30, 0, 30.0), ("unknow", 1, 1, 0, 1.0)]
    assert_same_rows(sales_by_intended_city(sales).collect(), want)
    assert sales_by_intended_city(sales.limit(0)).collect() == []
