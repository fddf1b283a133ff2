"""Sales line rules on hand-made dirty lines, one per rule."""

from __future__ import annotations

import math

import pytest

from feedlens.operators import sales as ops
from feedlens.operators import sales_quality as sq

# Made-up dirty sales lines for the test, one per rule.
# Each case: (line, expected (city, price) in the per-city view or None, expected year or None).
CASES = [
    ("Date Ville Produit Prix", None, None),
    ("", None, None),
    (" \t ", None, None),
    ("2023-01-05 Fes Stylo 10.5", ("Fes", 10.5), "2023"),
    ("\t2023-02-06\tFes  Stylo 20 ", ("Fes", 20.0), "2023"),
    ("2024-03-07 Fes Stylo 30 extra", ("Fes", 30.0), "2024"),
    ("2024-03-08 Fes Stylo abc", ("Fes", 0.0), "2024"),
    ("2024-03-09 Fes Stylo 1,5", ("Fes", 0.0), "2024"),
    ("2024-03-10 Fes Stylo -5", ("Fes", -5.0), "2024"),
    ("2023-02-30 Oujda Stylo 1e2", ("Oujda", 100.0), "2023"),
    ("2024/01/01 Oujda Stylo 7d", ("Oujda", 7.0), "2024"),
    ("15/01/2023 Oujda Stylo 50", ("Oujda", 50.0), None),
    ("2023-01-05 Oujda Stylo", ("UNKNOWN", 0.0), None),
    ("2023-01-05 El Jadida Stylo 40", ("El", 0.0), "2023"),
    ("2023-01-05 fes Stylo 1", ("fes", 1.0), "2023"),
    ("dateline Fes Stylo 999", None, None),
    ("2023-01-05 Fes Stylo inf", ("Fes", 0.0), "2023"),
    ("2023-01-05 Beni_Mellal Stylo 8", ("Beni_Mellal", 8.0), "2023"),
    ("15012023 Oujda Stylo 3", ("Oujda", 3.0), "1501"),
    ("2023-01-05 INVALID Stylo 2", ("INVALID", 2.0), "2023"),
    ("0099-01-01 Fes Stylo 2", ("Fes", 2.0), "99"),
    ("2023-01-05 Fes Stylo 12.50EUR\r", ("Fes", 0.0), "2023"),
    ("\x00\x012023-01-05 Fes Stylo +.5f\x1f", ("Fes", 0.5), "2023"),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [("f.txt", i + 1, line) for i, (line, _, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, value string")


def test_parse_sales_rows(lines):
    got = {r.line_no: r for r in ops.parse_sales(lines).collect()}
    for i, (line, city_price, year) in enumerate(CASES, start=1):
        if city_price is None:
            assert i not in got, line
            continue
        row = got[i]
        assert (row.city, row.price) == city_price, line
        assert row.year == year, line


def test_sales_by_city_and_year(lines):
    sales = ops.parse_sales(lines)
    by_city = {r.city: r.total for r in ops.sales_by_city(sales).collect()}
    assert by_city["Fes"] == pytest.approx(10.5 + 20 + 30 - 5 + 2 + 0.5)
    assert by_city["UNKNOWN"] == 0.0
    ordered = [(r.city, r.year) for r in ops.sales_by_city_year(sales).collect()]
    keys = [f"{c}_{y}".encode() for c, y in ordered]
    assert keys == sorted(keys)
    assert ("INVALID", "2023") in ordered and ("Oujda", "1501") in ordered


def test_nan_and_infinity_swamp_a_total(spark):
    rows = [("f", 1, "2023-01-01 A p NaN"), ("f", 2, "2023-01-01 A p 5"), ("f", 3, "2023-01-01 B p 1e999")]
    sales = ops.parse_sales(spark.createDataFrame(rows, "file_name string, line_no bigint, value string"))
    totals = {r.city: r.total for r in ops.sales_by_city(sales).collect()}
    assert math.isnan(totals["A"]) and totals["B"] == math.inf


def test_rejects_and_audit_cover_every_line(lines):
    rejects = sq.sales_rejects(lines).collect()
    audit = sq.sales_line_audit(lines).collect()[0]
    assert audit.lines == len(CASES)
    assert audit.clean + len(rejects) == len(CASES)
    reasons = {r.line_no: r.reason for r in rejects}
    assert reasons[1] == "header" and reasons[2] == "blank" and reasons[3] == "blank"
    assert reasons[13] == "short" and reasons[12] == "bad_date" and reasons[7] == "bad_price"


def test_empty_input(spark):
    empty = spark.createDataFrame([], "file_name string, line_no bigint, value string")
    assert ops.sales_by_city(ops.parse_sales(empty)).count() == 0
    assert ops.city_year_rollup(ops.parse_sales(empty)).count() == 1  # the grand total


def test_plan_has_no_python(lines):
    plan = ops.sales_by_city_year(ops.parse_sales(lines))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
