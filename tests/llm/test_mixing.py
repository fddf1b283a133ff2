"""Word budgets of sources, and the documents that fill them."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from feedlens.llm import mixing
from feedlens.llm.ordered import running_totals


def plain_targets(sizes, weights, most=3):
    """Share out, cap, and share the excess again until nothing is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), float(sum(sizes.values()))
    while True:
        total = sum(weight[s] for s in open_)
        over = {s for s in open_ if left * weight[s] / total > most * sizes[s]} if open_ else set()
        if not over:
            return target | {s: left * weight[s] / total for s in open_}
        target |= {s: most * sizes[s] for s in over}
        open_ -= over
        left = sum(sizes.values()) - sum(target.values())


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 1000, "c": 30, "B": 5, None: 700, "é": 0}, {"x": 5}, {"x": 0}, {f"s{i}": i * i for i in range(30)}])
def test_targets_equal_repeated_sharing(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(table).collect()}
    assert got == pytest.approx(plain_targets(sizes, mixing.WEIGHTS))


def test_running_totals(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["hot", "hot", "cold", None]), i, rng.randint(0, 9)) for i in rng.sample(range(10_000), 500)]
    got = running_totals(spark.createDataFrame(rows, "k string, o long, v long"), ["k"], [F.col("o")], {"total": F.col("v")}).collect()
    assert len(got) == 500
    assert all(r.total == sum(v for k, o, v in rows if k == r.k and o <= r.o) for r in got)


def made_up(spark):
    rng = random.Random(5)
    rows = [(i, " ".join("word" for _ in range(rng.randint(1, 60))), rng.choice(["big", "big", "big", "mid", "small"])) for i in range(900)]
    rows += [(1000, None, "mid"), (1001, "", "mid"), (1002, "no source here", None), (None, "no number", "big"), (7, rows[7][1], rows[7][2]), (1003, "long " * 5000, "big")]
    return spark.createDataFrame([(*r, 1.5) for r in rows], "doc_id long, text string, source string, draw double")


def test_each_source_comes_near_its_target(spark):
    documents = made_up(spark)
    measured = mixing.measured(documents).drop("text")
    taken = mixing.taken(measured, mixing.source_plan(measured)).collect()
    assert len(taken) == documents.count()
    for source in {r.source for r in taken}:
        own = [r for r in taken if r.source == source]
        assert sum(r["size"] for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r["size"] for r in own)
        assert len({r.copies for r in own}) <= 2
    assert all(r.taken <= 3 * r["size"] for r in taken)


def test_mixed_documents_repeat_rows_and_keep_columns(spark):
    documents = made_up(spark)
    mixed = mixing.mixed_documents(documents)
    assert mixed.columns == documents.columns
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mixing.mixed_documents(documents.repartition(5)).collect()))
    assert {r.draw for r in mixed.collect()} == {1.5}
    assert mixing.mixed_documents(documents.limit(0)).count() == 0


def test_a_column_can_give_the_quality(spark):
    """Made-up scores; the lower half of the words comes from documents that score low."""
    rows = [(i, "ten words " * 5, "rare" if i < 2000 else "full", (1.0 if i % 2 else 0.1) if i % 100 else None) for i in range(8000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, size double")
    mixed = mixing.mixed_documents(documents, weights=(1.0, 1.0), max_epochs=3, weight="size")
    often = {r.size: r["count"] for r in mixed.where("source = 'full'").groupBy("size").count().collect()}
    assert often[1.0] > 2 * often[0.1] > 0
    assert mixed.columns == documents.columns


def test_better_documents_are_taken_more_often(spark):
    draws = spark.range(4000).select(mixing.draw(1, F.lit(1.0), F.col("id")).alias("good"), mixing.draw(1, F.lit(0.25), F.col("id"), F.lit(1)).alias("poor"))
    wins = draws.where("good < poor").count()
    assert wins / 4000 == pytest.approx(0.8, abs=0.03)  # weight 1 against 1/4
