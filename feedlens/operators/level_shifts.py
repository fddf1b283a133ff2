"""Lasting changes in the level of a city's daily sales."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions import sales_fields as S

#: Least number of days in a level.
MIN_DAYS = 90
#: Costs are equal if they differ by less than this share of the whole.
ROUNDING = 1e-10


def levels(totals: np.ndarray, min_days: int = MIN_DAYS) -> list[int]:
    """Where to cut a series into levels: the start of each level, and the end of the last.

    The cuts cost least: squared deviations from the level's mean, plus a penalty per level that grows with the noise
    from day to day. On equal cost, fewer levels win, then earlier cuts. Levels are found from the end of the series
    backwards, each with all its possible ends at once.
    """
    n = len(totals)
    if n < 2 * min_days:
        return [0, n]
    x = totals - totals.mean()
    noise = np.mean(np.diff(x) ** 2) / 2
    penalty = 3 * np.log(n) * noise
    sums, squares = (np.concatenate([[0.0], np.cumsum(values)]) for values in (x, x * x))
    slack = ROUNDING * (squares[-1] + penalty)
    cost, count, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[n] = 0.0
    for start in range(n - min_days, -1, -1):
        ends = np.arange(start + min_days, n + 1)
        deviation = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = np.maximum(deviation, 0) + penalty + cost[ends]
        close = ends[total <= total.min() + slack]
        best = close[np.argmin(count[close])]
        cost[start], count[start], following[start] = total[best - start - min_days], count[best] + 1, best
    cuts = [0]
    while cuts[-1] < n:
        cuts.append(int(following[cuts[-1]]))
    return cuts


def level_table(days: pd.DataFrame, min_days: int = MIN_DAYS) -> pd.DataFrame:
    """One row per level of one city's ``days`` (city, day, total)."""
    days = days.sort_values("day")
    totals = days["total"].to_numpy(float)
    cuts = levels(totals, min_days)
    rows, before = [], None
    for start, end in zip(cuts, cuts[1:]):
        mean = float(totals[start:end].mean())
        change = (mean - before) / abs(before) * 100 if before else None
        rows.append((days["city"].iloc[0], days["day"].iloc[start], days["day"].iloc[end - 1], end - start, mean, change))
        before = mean
    return pd.DataFrame(rows, columns=["city", "first_day", "last_day", "days", "mean_total", "change_pct"]).astype({"change_pct": "Float64"})


def sales_level_shifts(sales: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """The levels of each city's daily sales: city, first_day, last_day, days, mean_total and change_pct.

    Days without sales, and those whose total isn't finite, are left out. Sales are summed per day before a city's days meet in
    one task, so what meets there grows with the calendar and not with the sales.
    """
    day = S.iso_date(F.col("date_raw")).alias("day")
    daily = sales.select("city", day, "price").where("day IS NOT NULL").groupBy("city", "day").agg(F.sum("price").alias("total"))
    finite = daily.where(~F.isnan("total") & (F.abs("total") < float("inf")))
    schema = "city string, first_day date, last_day date, days long, mean_total double, change_pct double"
    return finite.groupBy("city").applyInPandas(lambda days: level_table(days, min_days), schema)


# Workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
