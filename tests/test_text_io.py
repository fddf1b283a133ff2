"""Text export layout and round trips through raw text folders."""

from __future__ import annotations

import os

import pytest

from feedlens.functions.number_text import java_double_text
from feedlens.operators.sales import parse_sales, sales_by_city_year
from feedlens.plans.reports import export_totals
from feedlens.sources.text_lines import read_text_files


@pytest.mark.parametrize(
    "value, text",
    [
        (22184705.84, "2.218470584E7"),
        (1234.5, "1234.5"),
        (100.0, "100.0"),
        (-3.0, "-3.0"),
        (1e-4, "1.0E-4"),
        (0.001, "0.001"),
        (9999999.99, "9999999.99"),
        (1e7, "1.0E7"),
        (float("nan"), "NaN"),
        (float("inf"), "Infinity"),
        (float("-inf"), "-Infinity"),
        (0.0, "0.0"),
    ],
)
def test_java_double_text(value, text):
    assert java_double_text(value) == text
    if text not in ("NaN",):
        assert float(text.replace("Infinity", "inf")) == value


def test_export_round_trip_and_refusal(spark, scratch):
    rows = [("f", 1, "2023-01-05 NATION_1 p 10"), ("f", 2, "2023-01-05 NATION_10 p 22184705.84"), ("f", 3, "2024-01-05 A p -3")]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, value string")
    out = os.path.join(scratch, "export")
    got = [r.line for r in export_totals(sales_by_city_year(parse_sales(lines)), out).collect()]
    assert sorted(got) == sorted(["(A_2024,-3.0)", "(NATION_10_2023,2.218470584E7)", "(NATION_1_2023,10.0)"])
    in_file_order = [
        line.rstrip("\n")
        for name in sorted(os.listdir(out))
        if name.startswith("part-")
        for line in open(os.path.join(out, name), encoding="utf-8")
    ]
    assert in_file_order == ["(A_2024,-3.0)", "(NATION_10_2023,2.218470584E7)", "(NATION_1_2023,10.0)"]
    with pytest.raises(FileExistsError):
        export_totals(sales_by_city_year(parse_sales(lines)), out)


def test_read_text_files_numbers_lines_across_blocks(spark, scratch):
    folder = os.path.join(scratch, "raw")
    # Made-up files: a BOM, CRLF and CR endings, an empty line and a deliberately invalid byte.
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "wb") as f:
        f.write(b"\xef\xbb\xbfheader\r\nfirst\r\n\r\n" + b"".join(b"line %d\n" % i for i in range(3, 20003)) + b"last")
    with open(os.path.join(folder, "b.txt"), "wb") as f:
        f.write(b"one\rtwo\nbad \xff byte\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        rows = read_text_files(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    a = {r.line_no: r.value for r in rows if r.file_name.endswith("a.txt")}
    b = {r.line_no: r.value for r in rows if r.file_name.endswith("b.txt")}
    assert len(a) == 20004 and a[2] == "first" and a[3] == "" and a[4] == "line 3" and a[20004] == "last"
    assert a[10004] == "line 10003"
    assert b == {1: "one", 2: "two", 3: "bad \ufffd byte"}
