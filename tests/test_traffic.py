"""Time series on made-up timed requests: error spikes against a brute-force baseline, late arrivals."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest

from feedlens.operators import traffic

T0 = dt.datetime(2025, 3, 10, 8, 0)


def _timed(spark, per_minute_5xx: dict[int, int], quiet_minutes: range):
    rows = []
    for m in quiet_minutes:
        rows.append((f"10.0.0.{m % 7}", T0 + dt.timedelta(minutes=m, seconds=5), 200, 1))
    for m, k in per_minute_5xx.items():
        rows += [("10.0.1.1", T0 + dt.timedelta(minutes=m, seconds=30), 503, 1)] * k
    return spark.createDataFrame(rows, "ip string, event_ts timestamp, status int, response_size bigint")


def brute_force(per_minute_5xx: dict[int, int], first: int, last: int):
    series = {m: per_minute_5xx.get(m, 0) for m in range(first, last + 1)}
    out = []
    for m in range(first + 60, last + 1):
        window = [series[j] for j in range(m - 60, m)]
        mean, sd = statistics.fmean(window), statistics.pstdev(window)
        if series[m] >= 10 and series[m] > mean + 3 * sd:
            out.append((T0 + dt.timedelta(minutes=m), series[m], mean, sd))
    return out


def test_error_spikes_match_brute_force(spark):
    # Made-up incident: background 5xx noise, a spike inside the first hour (no full baseline),
    # a real spike later, and a high plateau that stops being a spike once it is the baseline.
    errors = {3: 2, 20: 30, 70: 1, 75: 3, 90: 12, 100: 40}
    errors.update({m: 11 for m in range(130, 200)})
    timed = _timed(spark, errors, range(0, 240, 3))
    got = sorted(tuple(r) for r in traffic.error_spike_minutes(timed).collect())
    want = brute_force(errors, 0, 239)
    assert [(g[0], g[1]) for g in got] == [(w[0], w[1]) for w in want]
    for g, w in zip(got, want):
        assert g[2] == pytest.approx(w[2]) and g[3] == pytest.approx(w[3])
    assert (T0 + dt.timedelta(minutes=100), 40) in [(g[0], g[1]) for g in got]


def test_late_arrivals_round_down_and_negative_delays(spark):
    rows = [
        (T0, T0 + dt.timedelta(hours=1)),  # exactly the threshold: not late
        (T0, T0 + dt.timedelta(hours=1, microseconds=1)),  # late
        (T0, T0 - dt.timedelta(seconds=1, microseconds=500)),  # clock ahead: -1.0005 s rounds down to -2
        (T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=1, seconds=59, microseconds=999999)),
    ]
    df = spark.createDataFrame(rows, "event_ts timestamp, ingest_ts timestamp")
    got = sorted(tuple(r) for r in traffic.late_arrivals(df).collect())
    assert got == [(T0.date(), 3, 1, 3600), ((T0 + dt.timedelta(days=1)).date(), 1, 0, 59)]
    only_ahead = spark.createDataFrame(rows[2:3], "event_ts timestamp, ingest_ts timestamp")
    assert [r.max_delay_s for r in traffic.late_arrivals(only_ahead).collect()] == [-2]
