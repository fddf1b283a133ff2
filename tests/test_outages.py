"""Server outages: limits of windows, and a stream whose rows arrive in any order."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq

from feedlens.operators.access import parse_access_time
from feedlens.streaming import jobs
from feedlens.streaming.io import ResultTable
from feedlens.operators.outages import outages, window_counts
from tests.compare import assert_same_rows

START = dt.datetime(2025, 3, 10, 12, tzinfo=dt.timezone.utc)


def line(minute: int, status: int, client: int = 1) -> str:
    return f'10.0.0.{client} - - [{START + dt.timedelta(minutes=minute):%d/%b/%Y:%H:%M:%S} +0000] "GET /a HTTP/1.1" {status} 5'


def made_up_lines() -> list[tuple]:
    """Made-up incidents: (file_name, line_no, value, ingest_ts)."""
    one, two, top = "logs/edge-1/a.log", "logs/edge-2/a.log", "top.log"
    rows = [(one, line(m, 503, m % 3)) for m in (1, 2, 3)] + [(one, line(15, 200, 9))] * 7 + [(one, line(m, 500, 4)) for m in (31, 32, 33)]
    rows += [(one, line(35, 200))] * 12  # three errors in fifteen requests: exactly a fifth
    rows += [(one, line(m, 599, 5)) for m in (71, 72, 73)]  # forty minutes after the last failing window
    rows += [(two, line(m, 502)) for m in (1, 2)] + [(two, line(41, 503))] * 3 + [(two, line(42, 200))] * 13  # too few, and under a fifth
    rows += [(top, line(5, 500, c)) for c in (1, 1, 2)] + [(one, "junk")]
    return [(name, i, value, START) for i, (name, value) in enumerate(rows)]


def plain_outages(requests):
    """Outages from (server, client, status, time)."""
    windows = defaultdict(list)
    for server, client, status, at in requests:
        if at is not None:
            windows[server, at.replace(minute=at.minute // 10 * 10, second=0, microsecond=0)].append((client, 500 <= status <= 599))
    out = []
    for server in {s for s, _ in windows}:
        failing = sorted(w for (s, w), r in windows.items() if s == server and sum(e for _, e in r) >= 3 and sum(e for _, e in r) * 5 >= len(r))
        groups = []
        for w in failing:
            if groups and (w - groups[-1][-1]).total_seconds() <= 1800:
                groups[-1].append(w)
            else:
                groups.append([w])
        for g in groups:
            end = g[-1] + dt.timedelta(minutes=10)
            inside = [r for (s, w), rs in windows.items() if s == server and g[0] <= w < end for r in rs]
            out.append((server, g[0], end, len(inside), sum(e for _, e in inside), len({c for c, e in inside if e})))
    return out


def utc(rows):
    return [(r[0], *(t.astimezone(dt.timezone.utc) for t in r[1:3]), *r[3:]) for r in rows]


def test_outages_like_the_plain_version(spark, sf001):
    timed = parse_access_time(spark.createDataFrame(made_up_lines(), jobs.ACCESS_FEED_SCHEMA))
    rows = [(r.file_name.split("/")[1] if r.file_name.count("/") > 1 else None, r.ip, r.status, r.event_ts.astimezone(dt.timezone.utc)) for r in timed.collect()]
    want = plain_outages(rows)
    got = utc(outages(window_counts(timed)).collect())
    assert_same_rows(got, want)
    assert {(r[0], r[3], r[4], r[5]) for r in want} == {("edge-1", 25, 6, 4), ("edge-1", 3, 3, 1), (None, 3, 3, 2)}
    assert outages(window_counts(timed.limit(0))).collect() == []


def deliver(rows, path):
    names = ("file_name", "line_no", "value", "ingest_ts")
    pq.write_table(pa.table({n: pa.array([r[i] for r in rows], pa.timestamp("us", "UTC") if n == "ingest_ts" else None) for i, n in enumerate(names)}), path)


def test_an_outage_is_listed_while_it_lasts_and_late_rows_change_it(spark, tmp_path):
    rows = made_up_lines()
    want = utc(outages(window_counts(parse_access_time(spark.createDataFrame(rows, jobs.ACCESS_FEED_SCHEMA)))).collect())
    for name, parts in {"in order": (rows[:3], rows[3:30], rows[30:]), "backwards": (rows[40:], rows[20:40], rows[:20])}.items():
        source, out, checkpoint = (str(tmp_path / name / x) for x in ("source", "out", "checkpoint"))
        os.makedirs(source)
        for i, part in enumerate(parts):
            deliver(part, f"{source}/{i}.parquet")
            jobs.server_outages_stream(spark, source, out, checkpoint)
            if name == "in order" and i == 0:
                assert [r[3:] for r in utc(ResultTable(out).read(spark, jobs.OUTAGES).collect())] == [(3, 3, 3)]
        jobs.server_outages_stream(spark, source, out, checkpoint)  # nothing new
        assert_same_rows(utc(ResultTable(out).read(spark, jobs.OUTAGES).collect()), want)
