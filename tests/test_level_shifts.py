"""Levels of daily sales against trying every way to cut a series."""

from __future__ import annotations

import datetime as dt
import math
import random
from functools import cache

from feedlens.operators.level_shifts import levels, sales_level_shifts
from feedlens.operators.sales import parse_sales

import numpy as np


def plain_levels(x: list[float], least: int) -> list[int]:
    n = len(x)
    if n < 2 * least:
        return [0, n]
    penalty = 3 * math.log(n) * sum((b - a) ** 2 for a, b in zip(x, x[1:])) / (n - 1) / 2

    def cost(cuts):
        parts = [x[a:b] for a, b in zip(cuts, cuts[1:])]
        return round(sum(sum((v - sum(p) / len(p)) ** 2 for v in p) + penalty for p in parts), 7)

    @cache
    def ways(start):
        """All ways to cut the rest from ``start`` on."""
        found = [(n,)] if n - start >= least else []
        for end in range(start + least, n - least + 1):
            found += [(end, *rest) for rest in ways(end)]
        return found

    return list(min(((0, *way) for way in ways(0)), key=lambda cuts: (cost(cuts), len(cuts), cuts)))


def test_cuts_like_trying_all_of_them():
    draw = random.Random(3)
    series = [[5.0] * 12, [0.0] * 6 + [9.0] * 6, [1.0, 3.0] * 8, [0.0, 0.0, 0.0, 8.0, 8.0, 8.0] * 2, [7.0], [1.0, 2.0], [0.0] * 5 + [4.0] + [0.0] * 5]
    series += [[float(draw.choice((0, 1)) + 6 * (i > cut) - 9 * (i > cut + 5)) for i in range(draw.randrange(8, 17))] for cut in range(2, 12) for _ in range(4)]
    for x in series:
        assert levels(np.array(x), 3) == plain_levels(x, 3), x


def test_a_shop_that_opens_and_closes(spark):
    first = dt.date(2024, 1, 1)
    lines = [("f", i, f"{first + dt.timedelta(i)} Ulm tea {100 + i % 3 + (50 if 100 <= i < 260 else 0)}.5") for i in range(400)]
    lines += [("f", 1000, "2024-02-02 Bonn tea NaN"), ("f", 1001, "2024-02-03 Bonn tea 0"), ("f", 1002, "2024-02-30 Bonn tea 5"), ("f", 1003, "2024-02-05 Bonn tea 0")]
    lines += [("f", 2000, "2024-02-02 Rom tea Infinity")]
    sales = parse_sales(spark.createDataFrame(lines, "file_name string, line_no long, value string"))
    rows = sorted(tuple(r) for r in sales_level_shifts(sales).collect())
    day = lambda i: first + dt.timedelta(i)
    assert rows[0] == ("Bonn", dt.date(2024, 2, 3), dt.date(2024, 2, 5), 2, 0.0, None)
    assert [r[:4] for r in rows[1:]] == [("Ulm", day(0), day(99), 100), ("Ulm", day(100), day(259), 160), ("Ulm", day(260), day(399), 140)]
    assert rows[1][5] is None and 48 < rows[2][5] < 51 and -34 < rows[3][5] < -32
    assert sales_level_shifts(sales.limit(0)).collect() == []
