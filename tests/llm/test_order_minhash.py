"""Order min-hash fingerprints against a plain version, and what edits and moves do to them."""

from __future__ import annotations

import hashlib

import xxhash
from pyspark.sql import functions as F

from feedlens.llm import order_minhash as om

def digest(*words: str) -> int:
    """Spark's XXH64 of several strings."""
    seed = 42
    for word in words:
        seed = xxhash.xxh64_intdigest(word.encode(), seed)
    return seed


def signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def plain_slots(text: str) -> list[tuple]:
    """For each slot, the chosen runs in text order: the meaning of a fingerprint, without its packing."""
    tokens = text.split()
    found = [tuple(tokens[i : i + om.RUN]) for i in range(max(len(tokens) - om.RUN + 1, min(len(tokens), 1)))]
    seen: dict[tuple, int] = {}
    ring = []
    for place, run in enumerate(found):
        before = seen.get(run, 0)
        seen[run] = before + 1
        top = digest(*run) & ~om.PLACES
        if before:
            top = xxhash.xxh64_intdigest(before.to_bytes(4, "little"), xxhash.xxh64_intdigest(top.to_bytes(8, "little"), 42)) & ~om.PLACES
        ring.append((signed(top), place, run, before))
    ring.sort()
    slots = []
    for k in range(om.SLOTS):
        start = sum(x[0] < -(1 << 63) + k * ((1 << 64) // om.SLOTS) for x in ring)
        chosen = [ring[(start + j) % len(ring)] for j in range(om.CHOSEN)]
        slots.append(tuple(x[2:] for x in sorted(chosen, key=lambda x: x[1])))
    return slots


def prints(spark, texts):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    return [r.f for r in rows.select("i", om.fingerprint(F.col("text")).alias("f")).orderBy("i").collect()]


def agreement(a: str, b: str) -> float:
    return sum(a[k : k + 4] == b[k : k + 4] for k in range(0, len(a), 4)) / om.SLOTS


def test_slots_agree_exactly_where_the_plain_version_selects_the_same_runs(spark):
    words = [hashlib.md5(str(i % 37).encode()).hexdigest()[:3] for i in range(0, 900, 7)]
    texts = [" ".join(words), " ".join(words[:60] + words[70:]), " ".join(words[60:] + words[:60]), "a b a b a b a b", "b a b a b", "one", "one two"]
    found = prints(spark, texts)
    plain = [plain_slots(t) for t in texts]
    for i in range(len(texts)):
        for j in range(len(texts)):
            same = [x == y for x, y in zip(plain[i], plain[j])]
            assert [found[i][4 * k : 4 * k + 4] == found[j][4 * k : 4 * k + 4] for k in range(om.SLOTS)] == same


def test_more_edits_and_moved_passages_lower_the_likeness(spark):
    words = [hashlib.md5(str(i).encode()).hexdigest()[:5] for i in range(400)]
    few = [w if i % 100 else "x" for i, w in enumerate(words)]
    many = [w if i % 10 else "x" for i, w in enumerate(words)]
    moved = [w for start in range(0, 400, 10) for w in reversed([words[start : start + 10]]) for w in w][200:] + words[:200]
    one, two, ten, turned, spaced = prints(spark, [" ".join(x) for x in (words, few, many, moved)] + ["\n ".join(words)])
    assert one == spaced
    assert 1 > agreement(one, two) > agreement(one, ten) > 0
    assert agreement(one, turned) < 0.8


def test_texts_without_words_and_unspaced_scripts(spark):
    null, empty, blank, thai, thai_edited = prints(spark, [None, "", " \n\t", "ภาษาไทยเขียนติดกันไม่มีช่องว่าง", "ภาษาไทยเขียนติดกันไม่มีช่องว่างเลย"])
    assert null == empty == blank == "0" * 4 * om.SLOTS
    assert 0.3 < agreement(thai, thai_edited) < 1


def expected(rows: list[tuple]) -> dict:
    """Edited text per id, where ids and texts are unique."""
    order = sorted(rows, key=lambda r: -r[0])
    out = {}
    for (i, text), (_, after) in zip(order, order[1:] + order[:1]):
        half = len(text or "") // 2
        out[i] = hashlib.sha256(((text or "")[: len(text or "") - half] + (after or "")[:half]).encode()).hexdigest()
    return out


def test_edited_texts_take_the_next_documents_beginning(spark, tmp_path):
    rows = [(7, "añb c d e f"), (3, "xyz"), (12, None), (5, "12345678901234567890"), (1, ""), (90, "long text " * 3000)]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string").withColumn("reader", F.lit("clash")).write.parquet(f"{folder}/documents.parquet")
    got = {r.doc_id: r for r in om.edit_likeness(spark, folder).collect()}
    assert {i: r.edited_sha256 for i, r in got.items()} == expected(rows)
    assert got[7].n_chars == 11 and got[12].n_chars == 0
    for r in got.values():
        assert abs(agreement(r.fingerprint, r.edited_fingerprint) - r.near_edited) < 1e-9


def test_repeated_ids_stay_one_row_each_and_one_document_follows_itself(spark, tmp_path):
    for name, rows in {"copies": [(1, "a b c")] * 50 + [(2, "d e f"), (2, "g h i")] + [(None, "x y")], "one": [(4, "abcd")], "none": []}.items():
        folder = str(tmp_path / name)
        spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
        got = om.edit_likeness(spark, folder).collect()
        assert len(got) == len(rows)
        if name == "one":
            assert got[0].near_next == 1 and got[0].edited_sha256 == hashlib.sha256(b"abab").hexdigest()
