"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np

from pricelab.llm import similar
from pricelab.llm.similar import keep_one_of_each, similar_groups


def brute(rows):
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    part = {i: i for i in sets}

    def find(x):
        while part[x] != x:
            x = part[x]
        return x

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                part[y] = x
    return {i: (len(sets[i]), find(i)) for i in ids}


def corpus(seed=3):
    rng = random.Random(seed)
    words = [f"w{k}" for k in range(300)]
    rows = []
    shared = [rng.choice(words) for _ in range(60)]
    for size in (6, 12, 40, 90, 250, 262, 330, 700):
        for _ in range(4):
            base = [rng.choice(words) for _ in range(size)]
            rows.append(base + shared)
            for share in (0.01, 0.02, 0.03, 0.04, 0.05):
                near = [rng.choice(words) if rng.random() < share else w for w in base]
                rows.append(near + (shared if rng.random() < 0.7 else []))
            rows.append(base + shared + [rng.choice(words) for _ in range(size // 5)])
    texts = [" ".join(r) for r in rows] + ["", None, "one", "ONE", "one two", "\n\t ", "é É", rows[0][0] * 3]
    texts += [texts[5]] * 30
    ids = rng.sample(range(10_000), len(texts))
    return list(zip(ids, texts, strict=True))


def test_groups_equal_all_pairs(spark):
    rows = corpus()
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(df).collect()}
    assert got == brute(rows)


def test_common_signatures_change_no_group(spark, monkeypatch):
    monkeypatch.setattr(similar, "ONE_OF", 1)
    monkeypatch.setattr(similar, "LEAST_SEEN", 3)
    monkeypatch.setattr(similar, "SLOT_SIGNATURES", 500)
    monkeypatch.setattr(similar, "BLOCK_SHINGLES", 300)
    rows = corpus(6)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert len(similar._common_signatures(df)) > 50
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(df).collect()} == brute(rows)


def test_one_of_each_group_stays(spark):
    rows = corpus(4)
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    kept = keep_one_of_each(df)
    assert kept.columns == df.columns
    want = {i for i, (_, c) in brute(rows).items() if i == c}
    assert sorted(r.doc_id for r in kept.collect()) == sorted(want)


def test_odd_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert similar_groups(empty).collect() == []
    rows = [(None, "a b c"), (None, None), (4, "a b c"), (4, "a b c"), (9, "A b c"), (2, None)]
    got = sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in similar_groups(spark.createDataFrame(rows, empty.schema)).collect())
    assert got == [("2", 0, 2), ("4", 1, 4), ("4", 1, 4), ("9", 1, 4), ("None", 0, None), ("None", 1, 4)]


def test_parity_bits_never_exceed_the_difference():
    rng = np.random.default_rng(5)
    for size in (1, 5, 150, 3000):
        one = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
        two = np.unique(np.concatenate([one[size // 5 :], rng.integers(0, 1 << 63, size // 4, dtype=np.uint64)]))
        bits = np.bitwise_count((similar.parity(one) ^ similar.parity(two)).view(np.uint64)).sum()
        assert bits <= len(np.setxor1d(one, two))
        assert (similar.parity(one) == similar.parity(one.copy())).all()
