"""A few made-up lines for each report, with the expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from feedlens.operators import access, access_quality, clients, sales, sales_quality, traffic
from feedlens.sources.text_lines import read_text_lines
from tests.compare import assert_same_rows

SALES = [
    "2021-01-05 Oslo mug 10", "2021-02-05 Oslo mug 10", "2022-01-05 Oslo cup 30", "2024-01-05 Oslo cup 40",
    "2021-01-05 Rome mug -5", "2022-01-05 Rome mug -10", "2022-01-05 rome mug 1", "0099-01-05 Bern mug 4", "short",
]


@pytest.fixture(scope="module")
def sold(spark):
    return sales.parse_sales(spark.createDataFrame([("f", i, v) for i, v in enumerate(SALES)], "file_name string, line_no long, value string"))


@pytest.mark.parametrize(("report", "expected"), [
    # Missing years aren't filled, a loss is measured against its absolute size, and '99' isn't a four-digit year.
    (sales.city_year_growth, [
        ("Oslo", "2021", 20.0, None, None), ("Oslo", "2022", 30.0, 20.0, 50.0), ("Oslo", "2024", 40.0, None, None),
        ("Rome", "2021", -5.0, None, None), ("Rome", "2022", -10.0, -5.0, -100.0), ("rome", "2022", 1.0, None, None),
    ]),
    (lambda rows: sales.top_cities_per_year(rows, 1), [("2021", 1, "Oslo", 20.0), ("2022", 1, "Oslo", 30.0), ("2024", 1, "Oslo", 40.0), ("99", 1, "Bern", 4.0)]),
    # All cities add up to 80.
    (sales.city_share_of_sales, [("Oslo", 90.0, 112.5), ("Rome", -15.0, -18.75), ("rome", 1.0, 1.25), ("Bern", 4.0, 5.0), ("UNKNOWN", 0.0, 0.0)]),
    (sales.refund_totals_by_city, [("Rome", 2, -15.0)]),
    (lambda rows: sales.sales_forecast_next_year(rows).where("city = 'Rome'"), [("Rome", -5.0, 2023, -15.0)]),
    (lambda rows: sales.sales_forecast_next_year(rows).select("city"), [("Oslo",), ("Rome",)]),
    (sales_quality.city_name_variants, [("rome", ["Rome", "rome"], 3)]),
    (sales_quality.sales_by_city_folded, [("oslo", 4, 90.0), ("rome", 3, -14.0), ("bern", 1, 4.0), ("unknown", 1, 0.0)]),
    # A short line has no product and no date, but year 99 is a year.
    (sales.sales_by_product, [("mug", 6, 10.0), ("cup", 2, 70.0)]),
    (sales.distinct_products_per_city, [("Oslo", 2, 4), ("Rome", 1, 2), ("rome", 1, 1), ("Bern", 1, 1)]),
    (lambda rows: sales.sales_by_month(rows).where("city <> 'Oslo'"), [
        ("Rome", dt.date(2021, 1, 1), 1, -5.0), ("Rome", dt.date(2022, 1, 1), 1, -10.0), ("rome", dt.date(2022, 1, 1), 1, 1.0), ("Bern", dt.date(99, 1, 1), 1, 4.0),
    ]),
    (sales.daily_sales_totals, [
        (dt.date(2021, 1, 5), 2, 5.0, 1), (dt.date(2021, 2, 5), 1, 10.0, 0), (dt.date(2022, 1, 5), 3, 21.0, 1), (dt.date(2024, 1, 5), 1, 40.0, 0), (dt.date(99, 1, 5), 1, 4.0, 0),
    ]),
])
def test_sales_reports(sold, report, expected):
    assert_same_rows(report(sold).collect(), expected)


def test_stores_are_the_folders_of_files(spark):
    lines = [("sales/s1/a", 1, "2021-01-05 Oslo mug 30"), ("sales/s1/b", 1, "2021-01-05 Rome mug 10"), ("sales/s1/b", 2, "short"), ("loose", 1, "2021-01-05 Oslo mug 0")]
    rows = sales.parse_sales(spark.createDataFrame(lines, "file_name string, line_no long, value string"))
    assert_same_rows(sales.sales_by_store(rows).collect(), [("s1", 3, 40.0), (None, 1, 0.0)])
    expected = [("s1", "Oslo", 1, 30.0, 75.0), ("s1", "Rome", 1, 10.0, 25.0), ("s1", "UNKNOWN", 1, 0.0, 0.0), (None, "Oslo", 1, 0.0, None)]
    assert_same_rows(sales.store_city_mix(rows).collect(), expected)


DAY = dt.datetime(2025, 3, 10, 23, 59, 59)
NEXT = DAY + dt.timedelta(seconds=1)
REQUESTS = [("a", "/x?1", 200, DAY), ("a", "/x?2", 404, NEXT), ("a", "/x", 700, NEXT), ("b", "/x?1", 301, NEXT), ("c", "/y", 99, None)]


@pytest.fixture(scope="module")
def requested(spark):
    return spark.createDataFrame(REQUESTS, "ip string, resource string, status int, event_ts timestamp")


@pytest.mark.parametrize(("report", "expected"), [
    (access.ip_request_histogram, [(1, 2, 2), (2, 1, 3)]),
    (access.resource_path_counts, [("/x", 4, 3, 2), ("/y", 1, 1, 0)]),
    (access.resource_status_matrix, [("/x?1", 1, 1, 0, 0, 0), ("/x?2", 0, 0, 1, 0, 0), ("/x", 0, 0, 0, 0, 1), ("/y", 0, 0, 0, 0, 1)]),
    (lambda rows: access.top_ips_per_day(rows, 1), [(DAY.date(), 1, "a", 1), (NEXT.date(), 1, "a", 2)]),
    (traffic.new_clients_per_day, [(DAY.date(), 1), (NEXT.date(), 1)]),
    # Status 700 is an error, but not the server's; the request without a time is in no day.
    (access.top_error_resources, [("/x", 1, 1, 100.0), ("/x?2", 1, 1, 100.0)]),
    (traffic.request_stats_by_day, [(DAY.date(), 1, 0, 0.0), (NEXT.date(), 3, 2, 200 / 3)]),
    (traffic.error_rate_per_minute, [(DAY.replace(second=0), 1, 0, 0, 0.0), (NEXT, 3, 2, 0, 200 / 3)]),
])
def test_access_reports(requested, report, expected):
    assert_same_rows(report(requested).collect(), expected)


def test_labels_that_tie_or_conflict(spark, requested):
    rows = [("a", "human", "rule", DAY), ("a", "bot", None, NEXT), ("a", "bot", "vendor", NEXT), ("a", "human", "manual", NEXT), ("b", "human", None, DAY)]
    labels = spark.createDataFrame(rows, "ip string, label string, source string, labeled_at timestamp")
    assert_same_rows(clients.latest_client_labels(labels).collect(), [("a", "bot", "vendor", NEXT, 4, True), ("b", "human", None, DAY, 1, False)])
    assert_same_rows(clients.bot_traffic_share(requested, labels).collect(), [(DAY.date(), 1, 0, 0, 100.0), (NEXT.date(), 2, 1, 0, 200 / 3)])
    assert_same_rows(clients.bot_paths(requested, labels).collect(), [("/x", 3, 1)])


def test_methods_as_written(spark):
    rows = spark.createDataFrame([("GET", 200), ("get", 404), ("GET", 400)], "method string, status int")
    assert_same_rows(access.method_distribution(rows).collect(), [("GET", 2, 1), ("get", 1, 1)])


def test_records_delivered_twice(spark):
    sent = '10.0.0.1 - - [10/Mar/2025:08:00:00 +0000] "GET / HTTP/1.1" {} 10'
    bad, good = sent.format(500), sent.format(200)
    rows = [("logs/e1/f", 1, bad, NEXT), ("logs/e1/f", 1, bad, DAY), ("logs/e1/f", 2, good, DAY), ("logs/e2/f", 1, good, NEXT), ("logs/e2/f", 2, "-", DAY)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, value string, ingest_ts timestamp")
    assert_same_rows(access_quality.access_dedup(lines).collect(), rows[1:])
    assert_same_rows(access_quality.request_stats_deduplicated(lines).collect(), [(3, 1, 100 / 3)])
    assert_same_rows(access_quality.edge_server_traffic(lines).collect(), [("e1", 3, 3, 2, 30), ("e2", 2, 1, 0, 10)])


def test_hosts_that_are_unknown(spark):
    good = '10.0.0.1 - - [10/Mar/2025:08:00:00 +0000] "GET / HTTP/1.1" 500 -'
    lines = spark.createDataFrame([("f1", 1, good), ("f1", 2, "-"), ("f2", 1, good), ("f3", 1, good), ("f4", 1, "-")], "file_name string, line_no long, value string")
    files = spark.createDataFrame([("f1", "h"), ("f2", None), ("f4", "idle")], "file_name string, host string")
    assert_same_rows(access_quality.host_error_rates(lines, files).collect(), [("h", 2, 1, 1, 100.0), (None, 2, 2, 2, 100.0), ("idle", 1, 0, 0, None)])


def test_only_one_carriage_return_goes(spark):
    rows = [("a", 1, " x\t\r\r"), ("a", 2, ""), ("a", 2, "")]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, value string")
    assert_same_rows(read_text_lines(lines, "sales").collect(), [("sales", "a", 1, " x\t\r"), ("sales", "a", 2, ""), ("sales", "a", 2, "")])
