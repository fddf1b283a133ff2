"""Busy networks and blocked clients against plain versions that use Python's own address types."""

from __future__ import annotations

import datetime as dt
import ipaddress
from collections import Counter, defaultdict

import pytest

from feedlens.functions.addresses import address_bits, network_name
from feedlens.operators.access import parse_access_time
from feedlens.operators.networks import blocked_clients_served, busy_networks
from feedlens.sources.tables import access_feed, load_table
from tests.compare import assert_same_rows


def address(text):
    try:
        return ipaddress.ip_address(text)
    except ValueError:
        return None


def test_network_names_follow_the_usual_short_form():
    for text, want in {
        "10.4.7.9": "10.4.7.9/32", "2001:DB8:0:0:1:0:0:1": "2001:db8::1:0:0:1/128", "::": "::/128", "::1": "::1/128", "1::": "1::/128",
        "0:0:1:2:3:0:0:4": "::1:2:3:0:0:4/128", "1:0:2:3:4:5:6:7": "1:0:2:3:4:5:6:7/128", "::ffff:10.0.0.1": "::ffff:a00:1/128", "10:0:0:20:0:0:0:3": "10:0:0:20::3/128",
    }.items():
        assert network_name(address_bits(text)) == want
    assert network_name(address_bits("10.4.7.9")[:17]) == "10.4.0.0/16"
    for junk in (None, "", "-", "10.1.1", "10.1.1.256", "fe80::1%eth0", "1.2.3.4 ", "é", "host\0"):
        assert address_bits(junk) is None


def plain_busy(ips, percent):
    held, rows = Counter(ips), []
    for levels in ((32, 24, 16, 8), (128, 64, 48, 32)):
        rest = {a: n for a, n in Counter(address(ip) for ip in ips).items() if a is not None and a.max_prefixlen == levels[0]}
        every = dict(rest)
        for length in levels:
            inside, all_of = defaultdict(int), Counter()
            for a, n in every.items():
                network = ipaddress.ip_network((a, length), strict=False)
                all_of[network] += n
                inside[network] += rest[a]
            busy = {n for n, r in inside.items() if r * 100 > percent * sum(held.values())}
            rows += [(network_name(address_bits(str(n.network_address))[: length + 1]), all_of[n], inside[n]) for n in busy]
            for a in rest:
                if ipaddress.ip_network((a, length), strict=False) in busy:
                    rest[a] = 0
    return rows


def test_busy_networks_like_the_plain_version(spark, sf001):
    timed = parse_access_time(access_feed(spark, sf001))
    ips = [r.ip for r in timed.select("ip").collect()]
    for percent in (1, 3):
        got = busy_networks(timed, percent / 100).collect()
        assert_same_rows(got, plain_busy(ips, percent))
        assert got


def test_one_noisy_machine_does_not_make_its_range_busy(spark):
    ips = ["10.0.0.1"] * 50 + ["2001:db8::1"] * 3 + ["2001:0DB8:0::1"] * 3 + [f"10.0.{i}.9" for i in range(40)] + ["junk"] * 4
    rows = spark.createDataFrame([(ip,) for ip in ips], "ip string")
    assert_same_rows(busy_networks(rows, 0.05).collect(), [("10.0.0.1/32", 50, 50), ("10.0.0.0/16", 90, 40), ("2001:db8::1/128", 6, 6)])
    assert_same_rows(busy_networks(rows, 0.06).collect(), [("10.0.0.1/32", 50, 50), ("10.0.0.0/16", 90, 40)])  # 6 of 100 isn't over 6%
    assert busy_networks(rows.limit(0)).collect() == []


def plain_blocked(requests, entries):
    networks = defaultdict(list)
    for name, start, end in entries:
        a, slash, length = name.partition("/")
        a = address(a)
        if a is None or slash and not (length.isdigit() and int(length) <= a.max_prefixlen):
            continue
        networks[name, ipaddress.ip_network((a, int(length) if slash else a.max_prefixlen), strict=False)].append((start, end))
    found = defaultdict(list)
    known = {ip: address(ip) for ip in {r[1] for r in requests}}
    for (name, network), spans in networks.items():
        for server, ip, status, ts in requests:
            a = known[ip]
            if a is not None and a.version == network.version and a in network and any(s <= ts and (e is None or ts < e) for s, e in spans):
                found[server, name].append((ip, status, ts))
    rows = []
    for (server, name), hits in found.items():
        served = [h for h in hits if h[1] < 400]
        rows.append((server, name, len(hits), len(served), len({h[0] for h in served}), max((h[2] for h in served), default=None)))
    return rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_blocked_clients_like_the_plain_version(spark, folder, request):
    folder = request.getfixturevalue(folder)
    timed = parse_access_time(access_feed(spark, folder))
    entries = load_table(spark, folder, "block_list")
    requests = [(r.file_name.split("/")[1] if r.file_name.count("/") > 1 else None, r.ip, r.status, r.event_ts) for r in timed.where("event_ts IS NOT NULL").collect()]
    plain = plain_blocked(requests, [tuple(r)[:3] for r in entries.select("network", "blocked_from", "blocked_until").collect()])
    assert_same_rows(blocked_clients_served(timed, entries).collect(), plain)
    assert plain


def test_blocks_at_their_limits(spark):
    at = lambda minute, day=10: dt.datetime(2025, 3, day, 12, minute, tzinfo=dt.timezone.utc)
    block = [
        ("10.0.0.9/24", at(10), at(20)), ("10.0.0.9/24", at(15), at(30)), ("10.0.0.9/24", at(10), at(20)), ("10.0.0.0/24", at(40), None),
        ("0.0.0.0/0", at(0, 12), at(0, 11)), ("nowhere", at(0), None), ("10.0.0.1/33", at(0), None), ("10.0.0.1/", at(0), None), ("2001:DB8::/32", at(0), at(59)),
    ]
    seen = [("a/b/c", "10.0.0.1", 200, at(m)) for m in (9, 10, 19, 20, 29, 30, 40)] + [("a/b/c", "10.0.0.1", 200, at(0, 25)), ("top", "2001:db8::5", 500, at(1)), ("a/b/c", "10.0.0.1", 404, None)]
    timed = spark.createDataFrame(seen, "file_name string, ip string, status int, event_ts timestamp")
    entries = spark.createDataFrame(block, "network string, blocked_from timestamp, blocked_until timestamp")
    want = [("b", "10.0.0.9/24", 4, 4, 1, at(29)), ("b", "10.0.0.0/24", 2, 2, 1, at(0, 25)), (None, "2001:DB8::/32", 1, 0, 0, None)]
    rows = [(*r[:5], r[5] and r[5].astimezone(dt.timezone.utc)) for r in blocked_clients_served(timed, entries).collect()]
    assert_same_rows(rows, want)
    assert blocked_clients_served(timed, entries.limit(0)).collect() == []
    assert blocked_clients_served(timed.limit(0), entries).collect() == []
