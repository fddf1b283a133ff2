"""Funnel and page sets against plain versions over each client's requests in order."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from itertools import combinations, product

import pytest

from feedlens.operators.access import parse_access_time
from feedlens.operators.visit_patterns import checkout_funnel, pages_visited_together
from feedlens.sources.tables import access_feed
from tests.compare import assert_same_rows

START = dt.datetime(2025, 3, 10, tzinfo=dt.timezone.utc)
SCHEMA = "file_name string, line_no long, ip string, resource string, status int, event_ts timestamp"


def plain_sessions(rows, gap=1800):
    """Lists of (time, resource, status) from rows (ip, resource, status, time)."""
    clients = defaultdict(list)
    for ip, resource, status, at in rows:
        if at is not None:
            clients[ip].append((at, resource, status))
    for ip, requests in clients.items():
        requests.sort(key=lambda r: r[0])
        session = []
        for request in requests:
            if session and (request[0] - session[-1][0]).total_seconds() > gap:
                yield ip, session
                session = []
            session.append(request)
        yield ip, session


def plain_funnel(rows, steps, limit):
    reach = [0] * len(steps)
    for _, session in plain_sessions(rows):
        times = [[at for at, resource, status in session if status < 400 and resource.startswith("/") and resource[1:].split("?")[0].split("/")[0] == step] for step in steps]
        for k in range(1, len(steps) + 1):
            chains = (c for c in product(*times[:k]) if list(c) == sorted(c) and (c[-1] - c[0]).total_seconds() <= limit)
            reach[k - 1] += next(chains, None) is not None
    return [(k, step, n, n / reach[0] * 100 if reach[0] else None) for k, (step, n) in enumerate(zip(steps, reach), 1)]


def plain_sets(rows, share, min_clients):
    baskets = []
    for ip, session in plain_sessions(rows):
        paths = {resource.split("?")[0] for _, resource, status in session if status < 400}
        if len(paths) > 1:
            baskets.append((ip, paths))
    total, single, held = len(baskets), defaultdict(int), defaultdict(list)
    for _, paths in baskets:
        for path in paths:
            single[path] += 1
    frequent = {p for p, n in single.items() if n >= share * total}
    for ip, paths in baskets:
        for size in range(2, len(paths & frequent) + 1):
            for chosen in combinations(sorted(paths & frequent, key=str.encode), size):
                held[chosen].append(ip)
    out = []
    for chosen, ips in held.items():
        if len(ips) >= share * total and len(set(ips)) >= min_clients:
            lift = len(ips) / total
            for path in chosen:
                lift /= single[path] / total
            out.append((chosen, len(ips), len(set(ips)), lift))
    return out


def made_up(spark, visits):
    """Requests from (ip, minute, resource, status)."""
    rows = [("f", i, ip, resource, status, None if minute is None else START + dt.timedelta(minutes=minute)) for i, (ip, minute, resource, status) in enumerate(visits)]
    return spark.createDataFrame(rows, SCHEMA)


def collected(timed):
    return [(r.ip, r.resource, r.status, r.event_ts) for r in timed.select("ip", "resource", "status", "event_ts").collect()]


def random_visits():
    places = ["/catalog", "/catalog/tea?x=1", "/cart", "/cart?id=2", "/checkout/pay", "/orders", "/orders/9", "/Cart", "cart", "//cart", "/", "/index.html"]
    draw = random.Random(7)
    return [(f"c{draw.randrange(40)}", draw.choice((None, *range(0, 800, 2))), draw.choice(places), draw.choice((200, 200, 301, 404))) for _ in range(2500)]


@pytest.mark.parametrize("minutes", [5, 60])
def test_funnel_like_the_plain_version(spark, minutes):
    timed = made_up(spark, random_visits())
    steps = ("catalog", "cart", "checkout", "orders")
    got = checkout_funnel(timed, steps, minutes * 60).collect()
    assert_same_rows(got, plain_funnel(collected(timed), steps, minutes * 60))
    assert got[1].sessions > 0


def test_steps_of_one_instant_the_limit_and_long_sessions(spark):
    visits = [("same", 0, "/c", 200), ("same", 0, "/b", 200), ("same", 0, "/a", 200), ("back", 0, "/b", 200), ("back", 1, "/a", 200), ("back", 2, "/c", 200)]
    visits += [("exact", m, "/a" if m == 0 else "/b" if m == 40 else "/c" if m == 60 else "/x", 200) for m in range(0, 61, 20)]
    visits += [("late", m, "/a" if m == 0 else "/b" if m == 40 else "/c" if m == 61 else "/x", 200) for m in (0, 20, 40, 61)]
    visits += [("again", m, {0: "/a", 50: "/a", 60: "/b", 100: "/c"}.get(m, "/x"), 200) for m in range(0, 101, 10)]
    got = [tuple(r) for r in checkout_funnel(made_up(spark, visits), ("a", "b", "c"), 3600).collect()]
    assert [r[:3] for r in got] == [(1, "a", 5), (2, "b", 4), (3, "c", 3)]
    empty = checkout_funnel(made_up(spark, visits).limit(0), ("a", "b")).collect()
    assert [tuple(r) for r in empty] == [(1, "a", 0, None), (2, "b", 0, None)]
    with pytest.raises(ValueError):
        checkout_funnel(made_up(spark, visits), ("a", "a"))


def test_page_sets_like_the_plain_version(spark, sf001):
    timed = parse_access_time(access_feed(spark, sf001))
    assert_same_rows(pages_visited_together(timed).collect(), plain_sets(collected(timed), 0.01, 10))
    busy = made_up(spark, random_visits())
    for share, clients in ((0.05, 3), (0.3, 1)):
        got = pages_visited_together(busy, share, clients).collect()
        assert_same_rows(got, plain_sets(collected(busy), share, clients))
        assert share > 0.1 or any(len(r.paths) > 2 for r in got)


def test_sets_at_exactly_the_least_share(spark):
    visits = [(f"c{i}", 0, path, 200) for i in range(100) for path in (("/a", "/b") if i < 7 else ("/x", f"/{i}"))]
    assert [tuple(r)[:3] for r in pages_visited_together(made_up(spark, visits), 0.07, 7).collect()] == [(["/a", "/b"], 7, 7)]
    assert pages_visited_together(made_up(spark, visits), 0.07, 8).collect() == []
    assert pages_visited_together(made_up(spark, visits).limit(0)).collect() == []
