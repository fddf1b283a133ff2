"""Typed sales rows and the sales aggregates built on them.

``parse_sales`` applies the fixed sales schema to raw lines; every other function here takes its
output. Aggregates are declared with built-in functions, so Spark plans them as a partial
(map-side) aggregation, one shuffle on the grouping keys and a final aggregation: a city holding a
third of all lines costs one partial row per task, not a hot shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions import sales_fields as S
from feedlens.operators.sketches import grouped_distinct_estimate, grouped_quantiles

SALES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("date_raw", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("year", T.StringType()),
    ]
)


def classify_sales_lines(lines: DataFrame) -> DataFrame:
    """Every line with its stripped text, tokens and the flags the sales rules use.

    Adds ``blank``, ``header``, ``n_tokens``, ``full`` (four or more tokens, not blank or header),
    ``short``, ``price_ok``, ``date_raw``, ``city``, ``product``, ``price`` and ``year``. Keeps all
    input columns. Audits and quarantines use it so they agree with ``parse_sales`` row by row.
    """
    stripped = S.stripped_line(F.col("value"))
    staged = lines.withColumn("_line", stripped).withColumn("_tok", S.tokens(F.col("_line")))
    blank = S.is_blank(F.col("_line"))
    header = S.is_header(F.col("_line"))
    n = F.when(blank, F.lit(0)).otherwise(F.size("_tok"))
    full = ~blank & ~header & (n >= 4)
    date_tok = F.get(F.col("_tok"), 0)
    price_tok = F.get(F.col("_tok"), 3)
    return staged.select(
        *lines.columns,
        blank.alias("blank"),
        header.alias("header"),
        n.alias("n_tokens"),
        full.alias("full"),
        (~blank & ~header & ~full).alias("short"),
        F.when(full, S.price_is_number(price_tok)).alias("price_ok"),
        F.when(full, date_tok).alias("date_raw"),
        F.when(full, F.get(F.col("_tok"), 1)).otherwise(F.lit(S.UNKNOWN_CITY)).alias("city"),
        F.when(full, F.get(F.col("_tok"), 2)).alias("product"),
        F.when(full, S.price_value(price_tok)).otherwise(F.lit(0.0)).alias("price"),
        F.when(full, S.sale_year(date_tok)).alias("year"),
    )


def parse_sales(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed sale rows from raw lines ``(file_name, line_no, value)``.

    Each value is stripped of U+0000-U+0020 at both ends; empty lines and lines starting with
    'date' in any case (headers, also mid-file) are dropped. The rest is split on whitespace runs
    and gives one row: tokens 0-3 are date, city, product and price, extra tokens are ignored.
    A line under four tokens counts as city 'UNKNOWN' with price 0.0 and NULL date, product and
    year. A price that is not a number (units, decimal commas, 'n/a') is 0.0. The year is that of a
    valid ISO date, else the first four characters when they are digits, else NULL. Tokens are
    kept as delivered: case and Unicode form are not normalised, and a two-word city shifts the
    tokens after it. ``keep`` names further columns of ``lines`` to carry.
    """
    stripped = S.stripped_line(F.col("value"))
    kept = lines.select("file_name", "line_no", *keep, stripped.alias("_line")).where(
        ~S.is_blank(F.col("_line")) & ~S.is_header(F.col("_line"))
    )
    toks = kept.select("file_name", "line_no", *keep, S.tokens(F.col("_line")).alias("_tok"))
    full = F.size("_tok") >= 4
    date_tok = F.get(F.col("_tok"), 0)
    price_tok = F.get(F.col("_tok"), 3)
    typed = toks.select(
        "file_name",
        "line_no",
        *keep,
        F.when(full, date_tok).alias("date_raw"),
        F.when(full, F.get(F.col("_tok"), 1)).otherwise(F.lit(S.UNKNOWN_CITY)).alias("city"),
        F.when(full, F.get(F.col("_tok"), 2)).alias("product"),
        F.when(full, S.price_value(price_tok)).otherwise(F.lit(0.0)).alias("price"),
        F.when(full, S.sale_year(date_tok)).alias("year"),
    )
    return typed.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SALES_SCHEMA.fields], *keep)


def joined_key(city: Column, year: Column) -> Column:
    """The 'city_year' text whose UTF-8 byte order is the order of per-city-per-year reports."""
    return F.concat(city, F.lit("_"), year)


def sales_by_city(sales: DataFrame) -> DataFrame:
    """Total price per exact city string over all parsed rows (short lines under 'UNKNOWN'). No order."""
    return sales.groupBy("city").agg(F.sum("price").alias("total"))


def city_year_totals(sales: DataFrame) -> DataFrame:
    """Unordered totals per (city, year) for rows with a usable year."""
    return sales.where(F.col("year").isNotNull()).groupBy("city", "year").agg(F.sum("price").alias("total"))


def sales_by_city_year(sales: DataFrame) -> DataFrame:
    """Totals per (city, year) for rows with a year, ordered by the UTF-8 bytes of 'city_year'.

    The order differs from ordering by (city, year) when one city is a prefix of another
    ('NATION_10_1995' sorts before 'NATION_1_1995'). Cities named 'INVALID' or 'UNKNOWN' are kept.
    """
    return city_year_totals(sales).orderBy(joined_key(F.col("city"), F.col("year")))


def sales_by_product(sales: DataFrame) -> DataFrame:
    """Line count and total per exact product token, over rows with four or more tokens."""
    return (
        sales.where(F.col("product").isNotNull())
        .groupBy("product")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("total"))
    )


def sales_by_city_product(sales: DataFrame) -> DataFrame:
    """Line count and total per (city, product), over rows with four or more tokens."""
    return (
        sales.where(F.col("product").isNotNull())
        .groupBy("city", "product")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("total"))
    )


def sales_by_year(sales: DataFrame) -> DataFrame:
    """Line count and total per year text, over rows with a year."""
    return (
        sales.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("total"))
    )


def _with_iso_date(sales: DataFrame) -> DataFrame:
    return sales.withColumn("_date", S.iso_date(F.col("date_raw"))).where(F.col("_date").isNotNull())


def sales_by_month(sales: DataFrame) -> DataFrame:
    """Line count and total per (city, first day of month), for rows whose date is a valid ISO date."""
    return (
        _with_iso_date(sales)
        .groupBy("city", F.trunc("_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("total"))
    )


def daily_sales_totals(sales: DataFrame) -> DataFrame:
    """Line count, total and number of refunds (price < 0) per valid ISO sale date."""
    return (
        _with_iso_date(sales)
        .groupBy(F.col("_date").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("price").alias("total"),
            F.count_if(F.col("price") < 0).alias("refunds"),
        )
    )


def city_year_rollup(sales: DataFrame) -> DataFrame:
    """Totals per (city, year), a subtotal per city and a grand total, told apart by ``level``.

    The subtotals add up the totals per city and year, whose shuffle Spark reuses. The grand total is
    always there, with a NULL total if there are no sales.
    """
    totals = sales.where(F.col("year").isNotNull()).groupBy("city", "year").agg(F.sum("price").alias("total"))
    none = F.lit(None).cast("string")
    cities = totals.groupBy("city").agg(F.sum("total").alias("total"))
    return (
        totals.select(F.lit("city_year").alias("level"), "city", "year", "total")
        .unionByName(cities.select(F.lit("city").alias("level"), "city", none.alias("year"), "total"))
        .unionByName(totals.agg(F.sum("total").alias("total")).select(F.lit("all").alias("level"), none.alias("city"), none.alias("year"), "total"))
    )


def top_cities_per_year(sales: DataFrame, n: int = 3) -> DataFrame:
    """For each year, the ``n`` cities with the largest total, ranked 1..n.

    ``row_number() <= n`` over a per-year window lets Spark insert a partial group limit before the
    shuffle, so only ``n`` candidates per year and task move.
    """
    w = Window.partitionBy("year").orderBy(F.desc("total"), F.asc("city"))
    ranked = city_year_totals(sales).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).select("year", F.col("rank").cast("int"), "city", "total")


def _four_digit_years(sales: DataFrame) -> DataFrame:
    return city_year_totals(sales).where(F.col("year").rlike(r"^[0-9]{4}\z"))


def city_year_growth(sales: DataFrame) -> DataFrame:
    """Each (city, four-digit year) total with the previous calendar year's total and the change.

    The previous year must be exactly year - 1; gaps are not filled. ``growth_pct`` is
    (total - prev) / |prev| * 100, NULL when there is no previous row or it is 0. A ``lag`` over
    each city's years (a window of at most one row per year) replaces a self-join.
    """
    cur = _four_digit_years(sales).withColumn("_y", F.col("year").cast("int"))
    w = Window.partitionBy("city").orderBy("_y")
    prev_total = F.when(F.lag("_y").over(w) == F.col("_y") - 1, F.lag("total").over(w))
    with_prev = cur.withColumn("prev_total", prev_total)
    growth = F.when(
        F.col("prev_total").isNotNull() & (F.col("prev_total") != 0),
        (F.col("total") - F.col("prev_total")) / F.abs(F.col("prev_total")) * 100,
    )
    return with_prev.select("city", "year", "total", "prev_total", growth.alias("growth_pct"))


def city_share_of_sales(sales: DataFrame) -> DataFrame:
    """Each city's total and its percentage of the sum of all cities' totals (NULL when that is 0).

    The grand total is a scalar subquery over the per-city totals, so no row is paired with
    anything but one value.
    """
    by_city = sales_by_city(sales)
    grand = by_city.select(F.sum("total")).scalar()
    share = F.when(grand != 0, F.col("total") / grand * 100)
    return by_city.select("city", "total", share.alias("share_pct"))


def distinct_products_per_city(sales: DataFrame) -> DataFrame:
    """Exact number of distinct product strings and line count per city, over rows with a product."""
    return (
        sales.where(F.col("product").isNotNull())
        .groupBy("city")
        .agg(F.count_distinct("product").alias("products"), F.count(F.lit(1)).alias("lines"))
    )


def approx_distinct_products_per_city(sales: DataFrame) -> DataFrame:
    """Line count and a HyperLogLog estimate of distinct products per city (fixed-size sketches)."""
    est = grouped_distinct_estimate(sales.where(F.col("product").isNotNull()), ["city"], "product")
    return est.select("city", F.col("_rows").alias("lines"), F.col("_estimate").alias("products_est"))


def refund_totals_by_city(sales: DataFrame) -> DataFrame:
    """Count and sum of negative prices per city; cities without refunds are absent."""
    return (
        sales.where(F.col("price") < 0)
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("refunds"), F.sum("price").alias("refund_total"))
    )


def sales_forecast_next_year(sales: DataFrame) -> DataFrame:
    """Per city, an ordinary-least-squares line through (year, yearly total) and next year's value.

    Uses the built-in ``regr_slope`` / ``regr_intercept`` aggregates over one point per four-digit
    year; cities with fewer than two years are left out.
    """
    points = _four_digit_years(sales).select("city", F.col("year").cast("int").alias("x"), F.col("total").alias("y"))
    fit = points.groupBy("city").agg(
        F.count(F.lit(1)).alias("_n"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("_a"),
        (F.max("x") + 1).alias("forecast_year"),
    )
    return fit.where(F.col("_n") >= 2).select(
        "city",
        "slope",
        F.col("forecast_year").cast("int"),
        (F.col("_a") + F.col("slope") * F.col("forecast_year")).alias("forecast"),
    )


def price_quantiles_by_city(sales: DataFrame) -> DataFrame:
    """Line count and approximate median and 90th percentile of price per city.

    Over rows with four or more tokens, merged from per-task KLL sketches (see
    ``feedlens.operators.sketches``). Sketches skip NaN, which must sort above every number, so
    NaN is fed in as +Infinity and counted; a quantile landing on +Infinity is NaN when its target
    rank falls inside the NaN block at the top.
    """
    rows = sales.where(F.col("product").isNotNull()).select(
        "city",
        F.when(F.isnan("price"), F.lit(float("inf"))).otherwise(F.col("price")).alias("_price"),
        F.isnan("price").cast("int").alias("_nan"),
    )
    found = grouped_quantiles(rows, ["city"], "_price", [0.5, 0.9], kind="double", sums=("_nan",))

    def pick(name: str, fraction: float) -> Column:
        value = F.col(name)
        in_nan_block = F.col("_nan") > (1 - fraction) * F.col("_rows")
        return F.when((value == float("inf")) & in_nan_block, F.lit(float("nan"))).otherwise(value)

    return found.select("city", F.col("_rows").alias("lines"), pick("_q0", 0.5).alias("p50"), pick("_q1", 0.9).alias("p90"))


def file_folder(file_name: Column) -> Column:
    """The folder a delivered file sits in ('sales/store-257/batch-1.txt' -> 'store-257'), NULL at top level."""
    folder = F.regexp_extract(file_name, r"([^/]+)/[^/]*$", 1)
    return F.when(folder != F.lit(""), folder)


def sales_by_store(sales: DataFrame) -> DataFrame:
    """Lines and total price per store, the store being the folder of the delivered file.

    Over all parsed rows, as in the per-city totals (short lines count with 0.0).
    """
    return sales.groupBy(file_folder(F.col("file_name")).alias("store")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("price").alias("total")
    )


def store_city_mix(sales: DataFrame) -> DataFrame:
    """Each city's lines, total and share of its store's sales amount (store = file folder).

    A store whose files carry many cities unlike its own points at misrouted or merged files.
    The share is computed over the small (store, city) table; NULL when the store's total is 0.
    """
    per = sales.groupBy(file_folder(F.col("file_name")).alias("store"), "city").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("price").alias("total")
    )
    store_total = F.sum("total").over(Window.partitionBy("store"))
    share = F.when(store_total != 0, F.col("total") / store_total * 100)
    return per.select("store", "city", "lines", "total", share.alias("share_pct"))
