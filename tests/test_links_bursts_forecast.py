"""Broken links, error bursts, shifted prices, label agreement and the traffic forecast, with rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from feedlens.operators import access, clients, models, traffic
from feedlens.operators.sales_quality import missed_sales_by_city
from tests.conftest import data_root

T0 = dt.datetime(2025, 3, 10, 8, 0)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def test_broken_links(spark):
    # Made-up requests.
    rows = [
        ("a", "/gone?x=1", 404, at(0), ' "https://Shop.example/p?q#f" "ua"'),
        ("a", "/gone", 404, at(9), ' "https://Shop.example/p#z" "ua"'),
        ("b", "/gone", 404, None, ' "https://Shop.example/p"'),
        ("b", "/gone", 301, at(20), ' "https://Shop.example/p"'),
        ("b", "/gone", 500, at(30), ' "https://Shop.example/p"'),
        ("b", "/fine", 200, at(30), ' "https://Shop.example/p"'),
        ("b", "/gone", 404, at(30), ' "-" "ua"'),
        ("b", "/lost", 404, None, ' "x://y" "ua"'),
    ]
    requests = spark.createDataFrame(rows, "ip string, resource string, status int, event_ts timestamp, rest string")
    got = sorted(tuple(r) for r in access.broken_links(requests).collect())
    assert got == [("https://Shop.example/p", "/gone", 5, 3, 2, at(9), at(20)), ("x://y", "/lost", 1, 1, 1, None, None)]


def test_error_bursts(spark):
    # Made-up errors: "a" has three within ten minutes across a slice's edge, "b" two equal bursts, "c" errors
    # exactly ten minutes apart.
    rows = [("a", f"/{i}", 404, at(s)) for i, s in enumerate((0, 590, 610, 1189.9, 5000))]
    rows += [("b", "/login", 401, at(s)) for s in (3000, 3000, 100, 100)] + [("b", "/", 200, at(101)), ("b", "/", 500, None)]
    rows += [("c", "/", 500, at(0)), ("c", "/", 500, at(600))]
    timed = spark.createDataFrame(rows, "ip string, resource string, status int, event_ts timestamp")
    got = sorted(tuple(r) for r in clients.client_error_bursts(timed).collect())
    assert got == [("a", 5, 3, at(590), 3), ("b", 4, 2, at(100), 1), ("c", 2, 1, at(0), 1)]
    assert clients.client_error_bursts(timed.limit(0)).count() == 0


def test_shifted_prices(spark):
    # Made-up lines.
    values = [
        "2024-05-01 Kestrel Bay mug 12.00", "2024-05-01 Kestrel Bay mug -2 7", "2024-05-01 Kestrel cup 3.5 9", "2024-05-01 Kestrel Bay mug n/a",
        "2024-05-01 Oslo cup 1,5", "date city product price 5", "short 1",
    ]
    lines = spark.createDataFrame([("f", i, v) for i, v in enumerate(values)], "file_name string, line_no long, value string")
    assert [tuple(r) for r in missed_sales_by_city(lines).collect()] == [("Kestrel", 2, 10.0, 3.5)]


def test_forecast_covers_each_coming_hour(spark):
    # Two made-up days: 10 requests at 08:00 on the first, 20 on the second, one at 09:00 on the second.
    rows = [(at(0), 200, 1)] * 10 + [(at(86_400), 200, 1)] * 20 + [(at(90_000), 200, 1)]
    timed = spark.createDataFrame(rows, "event_ts timestamp, status int, response_size long")
    got = {r.hour: r.requests_est for r in traffic.hourly_traffic_forecast(timed).collect()}
    assert sorted(got) == [at(90_000 + 3600 * i) for i in range(1, 169)]
    assert got[at(2 * 86_400)] == 15.0 and got[at(2 * 86_400 + 3600)] == 0.5 and got[at(2 * 86_400 - 3600)] == 0.0
    assert traffic.hourly_traffic_forecast(timed.limit(0)).count() == 0


def test_forecast_of_a_withheld_week(spark):
    lines = spark.read.parquet(os.path.join(data_root(), "sf0.1", "access_feed.parquet"))
    timed = access.parse_access_time(lines).where("event_ts IS NOT NULL").select("event_ts", "status", "response_size").cache()
    actual = {r.hour: r.requests for r in traffic.requests_per_hour(timed).collect()}
    cut = max(actual) - dt.timedelta(hours=167)
    forecast = {r.hour: r.requests_est for r in traffic.hourly_traffic_forecast(timed.where(F.col("event_ts") < F.lit(cut))).collect()}
    earlier = [n for hour, n in actual.items() if hour < cut]
    mean = sum(earlier) / ((cut - min(actual)).total_seconds() / 3600)
    error = sum(abs(actual.get(h, 0) - n) for h, n in forecast.items())
    assert len(forecast) == 168
    assert error <= 0.5 * sum(abs(actual.get(h, 0) - mean) for h in forecast)
    timed.unpersist()


def test_unreliable_label_source_is_found(spark):
    folder = os.path.join(data_root(), "sf0.1")
    requests = access.parse_access_log(spark.read.parquet(f"{folder}/access_feed.parquet"), with_rest=True)
    labels = spark.read.parquet(f"{folder}/client_labels.parquet")
    rows = {r.source: r for r in models.label_agreement(requests, labels).collect()}
    assert sum(r.labeled for r in rows.values()) == labels.select("ip").distinct().count()
    assert sum(r.agreed for r in rows.values()) >= 0.85 * sum(r.scored for r in rows.values())
    # Deliberately wrong labels for half of one source's addresses.
    other = F.when(F.col("label") == "bot", "human").otherwise("bot")
    wrong = labels.withColumn("label", F.when((F.col("source") == "manual") & (F.crc32("ip") % 2 == 0), other).otherwise(F.col("label")))
    rows = {r.source: r.agree_pct for r in models.label_agreement(requests, wrong).collect()}
    assert min(rows, key=rows.get) == "manual"
