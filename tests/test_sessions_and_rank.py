"""Sessions split across time slices, transitions, and the path rank against a dense solve."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from feedlens.operators import graph, sessions

T0 = dt.datetime(2025, 3, 3, 0, 0, 0)


def _rows(spark, items):
    rows = [
        (ip, T0 + dt.timedelta(seconds=s), "f", i + 1, res, status)
        for i, (ip, s, res, status) in enumerate(items)
    ]
    return spark.createDataFrame(rows, "ip string, event_ts timestamp, file_name string, line_no bigint, resource string, status int")


def test_gap_of_exactly_thirty_minutes_continues_a_session(spark):
    items = [
        ("a", 0, "/x", 200),
        ("a", 1800, "/y?q=1", 404),  # exactly the gap: same session
        ("a", 3601, "/x", 200),  # over the gap: new session
        ("a", 3601, "/z", 500),  # same instant
        ("b", 100, "/x", 200),
    ]
    got = sorted(tuple(r) for r in sessions.sessionize_clients(_rows(spark, items)).collect())
    assert got == [
        ("a", T0, T0 + dt.timedelta(seconds=1800), 2, 2, 1),
        ("a", T0 + dt.timedelta(seconds=3601), T0 + dt.timedelta(seconds=3601), 2, 2, 1),
        ("b", T0 + dt.timedelta(seconds=100), T0 + dt.timedelta(seconds=100), 1, 1, 0),
    ]


@pytest.mark.parametrize("shift", [0, 900, 1799])
def test_a_long_session_spanning_many_slices_matches_brute_force(spark, shift):
    # Made-up traffic: a busy address every 10 minutes for 20 hours, with one 2-hour pause, plus a quiet one.
    items = [("busy", s, f"/p{(s // 600) % 3}", 200) for s in range(0, 72000, 600) if not 30000 <= s < 37200]
    items += [("quiet", 5000, "/p0", 200), ("quiet", 9000, "/p1", 200)]
    rows = _rows(spark, [(ip, s + shift, path, status) for ip, s, path, status in items])  # slices begin elsewhere
    got = sorted(tuple(r) for r in sessions.sessionize_clients(rows).collect())
    busy_times = [s for ip, s, _, _ in items if ip == "busy"]
    assert [(r[0], r[3]) for r in got] == [
        ("busy", sum(1 for s in busy_times if s < 30000)),
        ("busy", sum(1 for s in busy_times if s >= 37200)),
        ("quiet", 1),
        ("quiet", 1),
    ]
    pairs = {(r.from_path, r.to_path): (r.transitions, r.sessions) for r in sessions.resource_transitions(rows).collect()}
    expected: dict = {}
    seq = [(s, f"/p{(s // 600) % 3}") for s in busy_times]
    for (s1, p1), (s2, p2) in zip(seq, seq[1:]):
        if s2 - s1 <= 1800:
            expected[(p1, p2)] = expected.get((p1, p2), 0) + 1
    assert {k: v[0] for k, v in pairs.items()} == expected
    assert all(v[1] in (1, 2) for v in pairs.values())


def dense_rank(edges: dict[tuple[str, str], float], nodes: list[str], d: float = 0.85) -> dict[str, float]:
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = np.zeros(n)
    for (u, v), w in edges.items():
        m[idx[v], idx[u]] += w
        out[idx[u]] += w
    dangling = out == 0
    p = np.divide(m, out, out=np.zeros_like(m), where=out > 0)
    a = np.eye(n) - d * p - d * np.outer(np.ones(n), dangling) / n
    r = np.linalg.solve(a, np.full(n, (1 - d) / n))
    return {node: r[i] for node, i in idx.items()}


def test_rank_matches_dense_linear_solve(spark):
    rng = np.random.default_rng(7)
    nodes = [f"/n{i}" for i in range(30)]
    edges = {}
    for _ in range(80):
        u, v = rng.choice(25, 2, replace=False)  # nodes 25..29 only receive: dangling
        edges[(nodes[u], nodes[v])] = edges.get((nodes[u], nodes[v]), 0) + float(rng.integers(1, 5))
    edges[("/n3", "/n3")] = 4.0  # self pair: left out of the graph but its node stays
    rows = [(u, v, int(w), 1) for (u, v), w in edges.items()]
    transitions = spark.createDataFrame(rows, "from_path string, to_path string, transitions bigint, sessions bigint")
    got = {r.path: r.rank for r in graph.resource_rank(transitions).collect()}
    want = dense_rank({k: w for k, w in edges.items() if k[0] != k[1]}, sorted({n for e in edges for n in e}))
    assert set(got) == set(want)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for node, r in want.items():
        assert got[node] == pytest.approx(r, rel=1e-8)


def test_requests_sharing_an_instant_follow_file_line_and_path_order(spark):
    t = T0
    rows = [
        ("a", t, "logs/f2.log", 1, "/c", 200),
        ("a", t, "logs/f1.log", 9, "/b?x=1", 200),
        ("a", t, "logs/f1.log", 2, "/a", 200),
        ("a", t + dt.timedelta(seconds=1), "logs/f0.log", 1, "/d", 200),
        ("a", t + dt.timedelta(seconds=1), "logs/f0.log", 1, "/d", 200),  # repeated record
    ]
    df = spark.createDataFrame(rows, "ip string, event_ts timestamp, file_name string, line_no bigint, resource string, status int")
    got = sorted(tuple(r) for r in sessions.resource_transitions(df).collect())
    assert got == [("/a", "/b", 1, 1), ("/b", "/c", 1, 1), ("/c", "/d", 1, 1), ("/d", "/d", 1, 1)]
    one = sessions.sessionize_clients(df).collect()
    assert [(r.requests, r.resources) for r in one] == [(5, 4)]


def test_session_conversion_counts_sessions_by_entry_path(spark):
    # Made-up visits: one converts below /checkout, one only visits a look-alike path.
    items = [
        ("a", 0, "/index.html", 200),
        ("a", 60, "/checkout/pay?x=1", 200),
        ("a", 10000, "/index.html", 200),
        ("a", 10060, "/checkouts", 200),
        ("b", 0, "/cart", 200),
        ("b", 30, "/orders", 404),
    ]
    got = sorted(tuple(r) for r in sessions.session_conversion(_rows(spark, items)).collect())
    assert got == [("/cart", 1, 1, 100.0), ("/index.html", 2, 1, 50.0)]


def test_many_copies_of_one_record_give_self_pairs(spark):
    # Made-up deliveries: one record repeated 50 times, then two neighbours.
    rows = [("a", T0, "f.log", 1, "/a", 200)] * 50
    rows += [("a", T0, "f.log", 2, "/b", 200)]
    rows += [("a", T0 + dt.timedelta(seconds=10), "f.log", 3, "/c", 200)] * 3
    df = spark.createDataFrame(rows, "ip string, event_ts timestamp, file_name string, line_no bigint, resource string, status int")
    got = sorted(tuple(r) for r in sessions.resource_transitions(df).collect())
    assert got == [("/a", "/a", 49, 1), ("/a", "/b", 1, 1), ("/b", "/c", 1, 1), ("/c", "/c", 2, 1)]
    assert [(r.requests, r.resources) for r in sessions.sessionize_clients(df).collect()] == [(54, 3)]
