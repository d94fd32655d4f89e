"""Source divergence against SQL on made-up documents, and skybands against a plain search."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest

from pricelab.llm import divergence


def documents(rng):
    words = [f"w{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(300)] + ["Über", "ÜBER", "naïve", "日本", "don't", "x1y"]
    rows = []
    for k in range(400):
        lang, source = ["en", "de", None, "", "fr"][k % 5], ["web", "web", "web", "books", None, "", "Ünits"][k % 7]
        rows.append((k, " ".join(rng.choice(words, rng.integers(0, 40)).tolist()).title() if k % 3 else " ".join(rng.choice(words[:40], 30).tolist()), lang, source))
    rows += [(500, None, "en", "empty"), (501, "", "xx", "only"), (502, "123 !?", "xx", "other"), (502, "once", "yy", "one"), (503, "common " * 50_000, "en", "web"), *[(504, "same row", "en", "web")] * 4]
    return [(*r, "clash", 1) for r in rows]


@pytest.mark.parametrize("held", [None, 50])
def test_same_as_sql(spark, monkeypatch, held):
    if held:  # many small passes, skybands and blocks
        for name in ("HELD_TERMS", "HELD_ROWS", "BLOCK_ROWS"):
            monkeypatch.setattr(divergence, name, held)
    docs = spark.createDataFrame(documents(np.random.default_rng(4)), "doc_id long, text string, lang string, source string, term string, n int")
    database = duckdb.connect()
    database.register("documents", docs.toPandas())
    want = database.sql(divergence.DIVERGENCE_SQL).fetchall()
    got = [tuple(r) for r in divergence.divergence(docs).collect()]
    assert len(got) > 500 and sorted(got) == sorted(want)


def test_first_terms_survive_skybands():
    rng = np.random.default_rng(1)
    n, total, order = rng.integers(1, 30, 3000), rng.integers(1, 30, 3000), rng.permutation(3000)
    kept = set(divergence.skyband(n, total, order, 5).tolist())
    beaten = [((n >= n[i]) & (total <= total[i]) & (order < order[i])).sum() for i in range(3000)]
    assert kept == {i for i in range(3000) if beaten[i] < 5}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "text string, lang string, source string")
    assert divergence.divergence(docs).collect() == []
