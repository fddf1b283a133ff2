"""Line rules and text measures against a plain reading of their definitions."""

from __future__ import annotations

import os
import re

import pytest

from feedlens.llm import line_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


ODD = [
    None, "", " \n\t\n", "a", "a b c a b c", "x x x x", "one line\none line\n one line\n\none line\x85", "é ü | # € 😀 < > & % $ *\r\na\x0bb\x0cc",
    "a b c d a b c", "a a b a a b a a", "ab c d a bc d",
]


def test_measures_equal_plain_ones(spark):
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(ODD + ODD[:3])], "doc_id long, text string, words string")
    got = line_rules.judged(rows).collect()
    assert len(got) == len(ODD) + 3
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_measures(r.text), r.text
        assert r.base_failed and not r.kept
    assert line_rules.judged(rows.limit(0)).count() == 0


PROSE = "The committee met on Tuesday to review the plans for a new bridge, which most of its members had not read before."


@pytest.mark.parametrize(
    ("line", "good"),
    [
        (PROSE, True), ("Yes.", True), ('He said "no."', True), ("Home", False), ("Home | News | Sport | Weather | Travel | Culture", False),
        ("This*** line### has$$$ marks%%% on&&& every word.", False), ("WIN!! BIG!! NOW!! CLICK!! HERE!! TODAY!!", False), ("Example Ltd. All rights reserved.", False),
    ],
)
def test_single_lines(spark, line, good):
    row = line_rules.judged(spark.createDataFrame([(1, line)], "doc_id long, text string")).first()
    assert row.clean_text == (line if good else "")


def test_an_article_about_a_notice_is_kept(spark):
    article = " ".join(f"The {i}th clause of the privacy policy changed what{i} the {i * 7} readers agreed{i} to." for i in range(12))
    row = line_rules.judged(spark.createDataFrame([(1, article)], "doc_id long, text string")).first()
    assert row.kept and row.clean_text == article


def test_documents_that_lose_most_text_are_rejected(spark):
    prose = "\n".join(" ".join(f"word{i * k}" for k in range(7, 40)) + "." for i in (101, 103, 107, 109))
    menu = "\n".join(f"Item {i} | Offer {i} | Price {i} | Basket {i}" for i in range(40))
    rows = spark.createDataFrame([(1, prose), (2, f"{prose}\nHome | Shop | Help"), (3, f"{prose}\n{menu}"), (4, f"{prose}\n" * 3)], "doc_id long, text string")
    got = {r.doc_id: r for r in line_rules.judged(rows).collect()}
    assert [got[i].kept for i in (1, 2, 3, 4)] == [True, True, False, False]
    assert got[2].clean_text == prose
    assert not got[3].base_failed and got[4].base_failed


def test_verdicts_agree_with_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality IS NOT NULL").select("doc_id", "quality")
    judged = line_rules.quality_verdicts(spark, folder).where("n_words >= 50").join(labels, "doc_id").collect()
    assert sum(r.kept == (r.quality == 1) for r in judged) >= 0.98 * len(judged) > 200
