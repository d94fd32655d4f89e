"""Hard negatives against a search of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelab.llm import negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score double, leaf int"


def brute(rows):
    ids, labels, x = np.array([r[0] for r in rows]), np.array([r[2] for r in rows]), np.array([r[1] for r in rows])
    want = set()
    for a in np.flatnonzero(ids % 10 == 0):
        scores = (x @ x[a]).astype(int)
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]][:3]
            want |= {(ids[a], ids[p], r + 1, ids[i], scores[p], scores[i]) for r, i in enumerate(fits)}
    return want


@pytest.mark.parametrize("part", [None, 40])
def test_same_as_all_pairs(spark, monkeypatch, part):
    if part:  # several parts and blocks a leaf
        monkeypatch.setattr(negatives, "PART", part)
        monkeypatch.setattr(negatives, "BLOCK", part)
    rng = np.random.default_rng(3)
    centres = rng.integers(-60, 60, (6, 8))
    made = np.concatenate([centres[rng.integers(0, 6, 500)] + rng.integers(-25, 25, (500, 8)), np.tile(centres[:1], (150, 1)), np.zeros((3, 8), int)])
    rows = [(k, v.astype(float).tolist(), int(rng.integers(0, 4))) for k, v in enumerate(made)]
    odd = [(1000, None, 1), (1010, [1.0, None] * 4, 1), (1020, [float("nan")] * 8, 1), (1030, [1.0] * 8, None), (1040, [float("inf")] * 8, 2), (None, [1.0] * 8, 1), (1050, [], 1), (1060, [1.0], 1)]
    df = spark.createDataFrame([(*r, 0.0, 0) for r in rows + odd + rows[:20]], SCHEMA)  # the first 20 rows stand there twice
    got = [tuple(r) for r in negatives.hard_negatives(df, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) > 300 and len(set(got)) == len(got)
    assert set(got) == brute(rows)


def test_leaves_out_subtrees():
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(40, 8)) * 10
    x = centres[rng.integers(0, 40, 5000)] + rng.normal(size=(5000, 8)) / 10
    tree = negatives.SplitTree(x[:2000], float(np.linalg.norm(x, axis=1).max()))
    leaf = tree.leaves(x)
    tree.low, tree.high = tree.ranges(x, leaf)
    scores = x[:100] @ x.T
    lo = np.partition(scores, -20, axis=1)[:, -20]
    reach = tree.reachable(x[:100], lo, scores.max(axis=1))
    assert reach[np.nonzero(scores >= lo[:, None])[0], leaf[np.nonzero(scores >= lo[:, None])[1]]].all()
    assert reach.mean() < 0.3


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(0, [10.0], 1, 0.0, 0), (1, [10.0], 1, 0.0, 0), (2, [7.0], 2, 0.0, 0)], SCHEMA)
    assert [tuple(r) for r in negatives.hard_negatives(df, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 100, 70)]
    assert negatives.hard_negatives(df.where("vec_id < 2"), F.col("vec_id") == 0).collect() == []
    assert negatives.hard_negatives(df.limit(0), F.col("vec_id") == 0).collect() == []
