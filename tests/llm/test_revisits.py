"""Revisits of made-up captures against a plain search for the latest earlier response."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from feedlens.llm import revisits

SCHEMA = "record_id long, url string, captured_at timestamp, kind string, status int, headers map<string,string>, content string, extra int"


def test_each_revisit_takes_the_latest_earlier_response(spark):
    rng = random.Random(9)
    rows = []
    for i in range(900):
        page = rng.choice(["hot", "hot", "b", "c"])
        response = rng.random() < 0.4
        tag = rng.choice(["t1", "t1", "t2"])
        at = rng.randint(0, 300)
        rows.append((i, f"http://x.org/{page}" + ("" if response else "#f"), at, "response" if response else "revisit", (200 if i % 7 else 404) if response else 304, {"ETag": tag}, f"body{i}" if response else None))
    table = spark.createDataFrame([(*r[:2], None, *r[3:], 1) for r in rows], SCHEMA)
    times = spark.createDataFrame([(r[0], r[2]) for r in rows], "record_id long, at long")
    table = table.join(times, "record_id").withColumn("captured_at", F.timestamp_seconds("at")).drop("at")
    got = {r.record_id: r for r in revisits.resolved(table).collect()}
    assert len(got) == 900
    for i, url, at, kind, status, headers, content in rows:
        earlier = [r for r in rows if r[3] == "response" and r[4] == 200 and r[1] == url[:-2] and r[2] < at] if kind == "revisit" else []
        last = max(earlier, key=lambda r: (r[2], r[0]), default=None)
        if kind == "response":
            assert (got[i].content, got[i].outcome, got[i].status) == (content, None, status)
        elif last is None:
            assert (got[i].outcome, got[i].content) == ("missing", None)
        else:
            same = last[5] == headers
            assert (got[i].source_id, got[i].outcome, got[i].content) == (last[0], "resolved" if same else "changed", last[6] if same else None)


def test_headers_and_odd_records(spark):
    rows = [
        (1, "http://a.org/", "response", 200, {"ETag": "W/x", "Content-Type": "text/html", "Expires": "old", "expires": "older"}, "page"),
        (2, "https://www.a.org#x", "revisit", 304, {"etag": "x", "EXPIRES": "new", "Content-Length": "0"}, None),
        (3, "http://a.org/", "revisit", 304, None, None), (4, None, "revisit", 304, {}, None), (5, "http://a.org/", None, None, None, None), (2, "https://www.a.org#x", "revisit", 304, {"etag": "x"}, None),
    ]
    table = spark.createDataFrame([(r[0], r[1], None, *r[2:], 1) for r in rows], SCHEMA).withColumn("captured_at", F.timestamp_seconds("record_id"))
    got = revisits.resolved(table).collect()
    first = next(r for r in got if r.record_id == 2 and "new" in str(r.headers))
    assert first.headers == {"etag": "x", "content-type": "text/html", "expires": "new"} and first.content == "page" and first.status == 200
    assert sorted((r.record_id, r.outcome) for r in got if r.outcome) == [(2, "resolved"), (2, "resolved"), (3, "unverified"), (4, "missing")]
    assert len(got) == 6 and revisits.resolved(table.limit(0)).count() == 0
