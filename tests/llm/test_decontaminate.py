"""Benchmark windows in texts against a search in plain Python."""

from __future__ import annotations

import random
import re

from pricelab.llm.decontaminate import contamination, remove_contaminated


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items):
    w, hit, named = words(text), set(), set()
    for item, body in items:
        b = words(body)
        n = min(10, len(b))
        windows = {tuple(b[k : k + n]) for k in range(len(b) - n + 1)} if b else set()
        for k in range(len(w) - n + 1):
            if b and tuple(w[k : k + n]) in windows:
                hit.update(range(k, k + n))
                if item is not None:
                    named.add(str(item))
    return len(w), len(hit), sorted(named)


def made_up(seed=5):
    rng = random.Random(seed)
    vocabulary = ["Éa", "éa", "tea", "x1", "the", "Of", "and", "öl", "zu", "9"]
    items = [(k, " ".join(rng.choice(vocabulary) for _ in range(n))) for k, n in enumerate((25, 14, 10, 9, 7, 6, 5, 11, 30))]
    items += [(None, items[0][1]), (3, items[1][1]), (40, ""), (41, None), (42, "!? --")]
    texts = [None, "", "tea", "  !"]
    for _ in range(60):
        filler = [f"f{rng.randrange(99)}" for _ in range(rng.randrange(40))]
        body = words(rng.choice(items[:9])[1])
        a = rng.randrange(len(body))
        at = rng.randrange(len(filler) + 1)
        text = rng.choice([" ", ", ", "\n-"]).join(filler[:at] + body[a : a + rng.choice([4, 8, 9, 10, 11, 25])] + filler[at:])
        texts.append(rng.choice([text, text.title(), text + ". " + text]))
    return items, texts + texts[:3] + [texts[20]] * 5


def test_hits_equal_plain_search(spark):
    items, texts = made_up()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in contamination(docs, bench).collect()}
    assert got == {k: brute(t, items) for k, t in enumerate(texts)}


def test_removal_keeps_clean_rows_and_columns(spark):
    items, texts = made_up(6)
    rows = [(k, t, "kept", 7) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string, n_hit int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    clean = remove_contaminated(docs, bench)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id for r in clean.collect()) == [k for k, t in enumerate(texts) if not brute(t, items)[1]]
    for r in remove_contaminated(docs, bench, spans_only=True).collect():
        n, hit, _ = brute(texts[r.doc_id], items)
        assert len(words(r.text)) == n - hit
        assert r.text == texts[r.doc_id] if not hit else True


def test_empty_tables(spark):
    items, texts = made_up()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert {r.n_hit for r in contamination(docs, none).collect()} == {0}
    assert contamination(docs.limit(0), none).collect() == []
