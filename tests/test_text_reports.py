"""The reports give the same from text folders as from delivered tables."""

from __future__ import annotations

import os
import tempfile

from feedlens.plans import reports, sales_jobs
from tests.compare import assert_same_rows


def test_reports_from_text_equal_those_from_tables(spark, sf001):
    got = reports.text_folder_reports(spark, sf001).collect()
    want = [("city", r.city, r.total) for r in sales_jobs.sales_by_city(spark, sf001).collect()]
    want += [("city_year", f"{r.city}_{r.year}", r.total) for r in sales_jobs.sales_by_city_year(spark, sf001).collect()]
    assert_same_rows(got, want + [tuple(r) for r in reports.access_log_report(spark, sf001).collect()])


def test_raw_files_with_marks_and_mixed_line_ends(spark):
    # Made-up files: a byte-order mark, all three line ends, a nested folder and no line feed at the end.
    sales, logs = tempfile.mkdtemp(prefix="feedlens-sales-"), tempfile.mkdtemp(prefix="feedlens-logs-")
    os.mkdir(f"{sales}/store-1")
    with open(f"{sales}/a.txt", "wb") as out:
        out.write(b"\xef\xbb\xbfdate city product price\r\n2024-01-01 Oslo cup 2.5\r2024-01-02 Oslo cup 1\nshort")
    with open(f"{sales}/store-1/b.txt", "wb") as out:
        out.write(b"\xef\xbb\xbf2023-01-01 Oslo cup 4\r\n\r\n")
    with open(f"{logs}/a.log", "wb") as out:
        out.write(b'10.0.0.1 - - [10/Mar/2025:08:00:00 +0000] "GET / HTTP/1.1" 404 -')
    got = reports.text_folder_reports(spark, "", sales, logs).collect()
    assert_same_rows(got, [
        ("city", "Oslo", 7.5), ("city", "UNKNOWN", 0.0), ("city_year", "Oslo_2024", 3.5), ("city_year", "Oslo_2023", 4.0),
        ("stats", "total_requests", 1.0), ("stats", "total_errors", 1.0), ("stats", "error_pct", 100.0),
        ("top_ips", "10.0.0.1", 1.0), ("top_resources", "/", 1.0), ("status", "404", 1.0),
    ])
