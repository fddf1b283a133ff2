"""Packed rows give every document back, and are nearly full."""

from __future__ import annotations

import os
import random

import numpy as np

from feedlens.llm import packing


def unpacked(rows, row, width=np.uint16):
    pieces = {}
    for r in rows:
        ids, positions = np.frombuffer(r.ids, width), np.frombuffer(r.positions, np.int32)
        assert len(ids) == len(positions) == row and r.segment_ends[0] == 0
        for doc_id, number, a, b in zip(r.doc_ids, r.pieces, r.segment_ends, r.segment_ends[1:]):
            assert positions[a:b].tolist() == list(range(b - a))
            pieces[doc_id, number] = ids[a:b].tolist()
    whole = {}
    for (doc_id, _), ids in sorted(pieces.items(), key=lambda x: (str(x[0][0]), x[0][1])):
        whole.setdefault(doc_id, []).extend(ids)
    return whole


def test_documents_come_back_exactly(spark):
    rng = random.Random(2)
    texts = {i: " ".join(rng.choice(["über", "tea", "日本", "<|endoftext|>", "\n\n", "x1"]) for _ in range(rng.randint(1, 90))) for i in range(200)}
    texts |= {500: "", 501: "long " * 9000, None: "no number"}
    documents = spark.createDataFrame([*texts.items(), (502, None)], "doc_id long, text string").repartition(3)
    ranks = packing.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], packing.RANKS_FILE))
    encoding, end = packing.tokenizer(ranks), max(ranks.values()) + 1
    for together in (4_000_000, 700):
        whole = unpacked(packing.packed(documents, ranks, 128, together).collect(), 128)
        assert {k: encoding.decode(v[:-1]) for k, v in whole.items()} == texts
        assert all(v[-1] == end for v in whole.values())
    assert packing.packed(documents.limit(0), ranks).count() == 0


def test_best_fit_equals_a_plain_search():
    rng = random.Random(7)
    lengths = [rng.randint(1, 100) for _ in range(600)]
    got = packing.best_fit(lengths, 100)
    rows = []
    for n in sorted(lengths, reverse=True):
        fitting = [r for r in rows if sum(r) + n <= 100]
        max(fitting, key=sum).append(n) if fitting else rows.append([n])
    assert sorted(i for r in got for i in r) == list(range(600))
    assert len(got) == len(rows) and all(sum(lengths[i] for i in r) <= 100 for r in got)
