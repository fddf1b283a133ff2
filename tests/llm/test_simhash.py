"""SimHash fingerprints and groups against a plain reading of their definition."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from feedlens.llm import simhash
from feedlens.llm.components import components


def plain_fingerprint(text, n=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(codes, max_bits):
    """Smallest index reachable from each code."""
    label = list(range(len(codes)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(codes):
            for j, b in enumerate(codes):
                if (a ^ b).bit_count() <= max_bits and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


@pytest.mark.parametrize("text", [None, "", " \t\n", "One", "one two THREE", "Ä b c d e\u00a0f g", "x " * 700, "a b c d e f g h i j " * 60])
def test_fingerprint_follows_its_definition(text):
    assert simhash.fingerprint(text) % (1 << 64) == plain_fingerprint(text)


def scattered(rng, centres, around):
    """Made-up fingerprints: random ones, and chains that wander off from some of them."""
    codes = [rng.getrandbits(64) for _ in range(centres)]
    for _ in range(around):
        code = rng.choice(codes)
        for bit in rng.sample(range(64), rng.randint(1, 6)):
            code ^= 1 << bit
        codes.append(code)
    return codes


def test_groups_equal_brute_force(spark):
    codes = sorted(set(scattered(random.Random(3), 60, 240)))
    signed = [c - (1 << 64) if c >> 63 else c for c in codes]
    rows = spark.createDataFrame([(i, c) for i, c in enumerate(signed)] + [(900, signed[7])], "id long, code long")
    for piece in (200_000, 3):  # also with nearly every bucket searched in pieces
        links = simhash.similar_fingerprints(rows.select("code").distinct(), 4, piece)
        stars = {r.a: r.b for r in components(links).collect()}
        got = [signed.index(c) if c not in stars else None for c in signed]
        groups = {}
        for i, c in enumerate(signed):
            groups.setdefault(stars.get(c, c), []).append(i)
        want = plain_components(codes, 4)
        assert sorted(map(min, groups.values())) == sorted(set(want))
        assert all(len({want[i] for i in g}) == 1 for g in groups.values()), got
    firsts = {r.code: r["first"] for r in simhash.near_duplicate_groups(rows).collect()}
    assert [firsts[c] for c in signed] == plain_components(codes, 4)


def test_dense_bucket_is_linked_whole():
    """All codes within three bits of one: a bucket whose pairs are nearly all links."""
    codes = np.array([(1 << a | 1 << b | 1 << c) for a in range(30) for b in range(a, 30) for c in range(b, 30)], np.uint64)
    codes = np.unique(codes)
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    codes = codes[np.argsort(rank)]
    assert set(simhash.linked(np.zeros(len(codes), int), codes, 4)) == {0}
    assert len(set(simhash.linked(np.zeros(len(codes), int), codes, 0))) == len(codes)


def test_components_of_a_long_path_and_a_ring(spark):
    path = [(i, i + 1) for i in range(40)]
    ring = [(100 + i, 100 + (i + 7) % 20) for i in range(20)]
    found = {r.a: r.b for r in components(spark.createDataFrame(path + ring + path + [(5, 5)], "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 120)}}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_one_document_of_each_group_stays(spark):
    long_text = " ".join(f"w{i}" for i in range(30_000))
    rows = [
        (3, long_text, "a"), (2, long_text.upper(), "b"), (5, None, "c"), (4, " ", "d"), (7, "quite another text than all others", "e"),
        (7, "quite another text than all others", "e"), (None, "a text that has no name at all", "f"), (None, long_text, "g"), (7, "seven again but with other words", "h"),
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string, code string")
    kept = simhash.one_of_each_group(documents)
    assert kept.columns == documents.columns
    assert sorted(r.code for r in kept.collect()) == ["b", "d", "e", "f", "h"]
    assert simhash.one_of_each_group(documents.limit(0)).count() == 0
