"""Nearest vectors against a search of all pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from pricelab.llm.nearest import Centroids, nearest


def test_recall_order_and_ties(spark):
    rng = np.random.default_rng(2)
    made = np.concatenate([rng.normal(size=(700, 16)), rng.normal(size=(40, 16)).repeat(5, axis=0), np.tile(rng.normal(size=(1, 16)), (300, 1))])
    rows = [(k, v.tolist(), 1.0) for k, v in enumerate(made)]
    odd = [(5000, None, 1.0), (5020, [0.0] * 16, 1.0), (5040, [float("nan")] * 16, 1.0), (5060, [1.0, None], 1.0), (None, [1.0] * 16, 1.0), (5080, [1.0], 1.0)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score double")
    got: dict[int, list] = {}
    for r in nearest(df, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert sorted(got) == list(range(0, len(made), 20))
    hits = 0
    for q, found in got.items():
        scores = np.einsum("ij,j->i", made, made[q])
        want = [k for k in np.lexsort((np.arange(len(made)), -scores)) if k != q][:20]
        assert [f[0] for f in found] == list(range(1, 21))
        assert [(-s, v) for _, v, s in found] == sorted((-s, v) for _, v, s in found)
        assert np.allclose([s for *_, s in found], scores[[v for _, v, _ in found]], rtol=1e-12)
        hits += np.isclose(np.sort([s for *_, s in found]), np.sort(scores[want])).sum()
    assert hits >= 0.9 * 20 * len(got)


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5])], "vec_id long, embedding array<double>")
    assert [(r.query_id, r["rank"], r.vec_id) for r in nearest(df, F.col("vec_id") == 0).collect()] == [(0, 1, 1)]
    assert nearest(df.limit(0), F.col("vec_id") == 0).collect() == []


def test_recall_holds_with_two_thousand_lists():
    rng = np.random.default_rng(5)
    made = rng.normal(size=(60_000, 64))
    made /= np.linalg.norm(made, axis=1, keepdims=True)
    index = Centroids(made[:20_000], 2_000)
    queries = made[-100:]
    best = np.argsort(-(queries @ made.T), axis=1)[:, 1:21]
    read = np.zeros((len(queries), 2_000), dtype=bool)
    read[index.near(queries)] = True
    row, lists = index.lists_of(made[best.ravel()])
    found = np.zeros(best.size, dtype=bool)
    np.logical_or.at(found, row, read[row // 20, lists])
    assert found.mean() > 0.95
