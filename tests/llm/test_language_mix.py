"""Languages of held-out documents, and mixtures of two."""

from __future__ import annotations

import os

import numpy as np
import pytest

from feedlens.llm import language_mix


def documents(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))


def test_held_out_documents_are_recognised(spark):
    found = {r.doc_id: r for r in language_mix.document_languages(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).collect()}
    rows = documents(spark).where("lang IS NOT NULL AND length(text) > 30").collect()
    asked = [r for r in rows if found[r.doc_id].held_out]
    assert len(asked) > 200
    assert sum(found[r.doc_id].lang_pred == r.lang for r in asked) >= 0.98 * len(asked)
    assert all(0 <= r.score <= 1 for r in found.values())


def test_mixtures_and_texts_without_letters(spark):
    rows = documents(spark)
    langs, model = language_mix.trained(rows)
    one = {x: next(r.text for r in rows.where(f"lang = '{x}' AND length(text) > 3000").collect())[:3000] for x in ("en", "fr")}
    found = {langs[i]: share for i, share in language_mix.mixture(one["en"] + " " + one["fr"], model).items()}
    assert found == pytest.approx({"en": 0.5, "fr": 0.5}, abs=0.12)
    assert {langs[i] for i in language_mix.mixture(one["fr"], model)} == {"fr"}
    assert [language_mix.mixture(t, model) for t in (None, "", " 12 %! ")] == [{}, {}, {}]
    assert language_mix.mixture("a", model)


def test_shares_are_the_likeliest():
    """Made-up chances of four trigrams in two languages, against trying a thousand mixtures."""
    chances = np.array([[0.6, 0.2], [0.2, 0.3], [0.1, 0.1], [0.1, 0.4]])
    for counts in ([60, 20, 10, 10], [1, 0, 0, 3], [500, 300, 100, 350], [0, 0, 0, 9]):
        counts = np.array(counts, float)
        shares, likelihood = language_mix.proportions(chances, counts)
        tried = {k / 1000: counts @ np.log(chances @ [k / 1000, 1 - k / 1000]) for k in range(1001)}
        assert shares[0] == pytest.approx(max(tried, key=tried.get), abs=0.02)
        assert likelihood == pytest.approx(max(tried.values()), abs=0.05)


def test_unknown_texts_are_rejected_and_columns_stay(spark):
    rows = documents(spark).select("doc_id", "text", "lang").limit(300)
    odd = spark.createDataFrame([(-1, None, "en"), (-2, "", None), (-3, "12 34", "en"), (None, "the and of the", "en"), (None, "the and of the", "en")], rows.schema)
    kept = language_mix.in_known_language(rows.unionByName(odd))
    assert kept.columns == rows.columns
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(None) == 2 and not {-1, -2, -3} & set(ids) and len(ids) >= 290
    assert language_mix.in_known_language(rows.limit(0)).count() == 0
