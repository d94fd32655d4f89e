"""What the queries report for whole tables, against plain searches.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import re

from pricelab.llm import queries

from .test_personal import PATTERNS, brute, made_up


def sha(parts):
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def test_personal_data_counts_and_digest(spark, scratch):
    texts = made_up(5)[7:]  # very long texts are searched in the tests of the operator
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    rows = queries.personal_data(spark, scratch).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        want = brute(texts[r.doc_id])
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == kind for _, k, _ in want) for kind in PATTERNS]
        listed = [f"{k}:{s}:{e}" for s, k, e in want]
        assert r.base_sha256 == sha(listed)
        assert [s for s in r.spans.split(",") if s and not s.startswith("context")] == listed


def words(text):
    low = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def test_contamination_has_one_row_a_document(spark, scratch):
    long = " ".join(f"w{k}" for k in range(25))
    items = [("b", long), ("a", long.upper() + "!"), ("c", "tiny item"), ("d", "?!"), ("e", None), ("f", "w3 w4")]
    texts = [None, "", "nothing", f"x {long} y", long[:30], " ".join(long.split()[4:15]), "A Tiny-ITEM, tiny item item", "w3", *[f"filler {k} " * 300 for k in range(5)], long, long]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = queries.benchmark_contamination(spark, scratch).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        own, hit, named = words(texts[r.doc_id]), set(), set()
        for item, text in items:
            n = min(10, len(words(text)))
            windows = {tuple(words(text)[k : k + n]) for k in range(len(words(text)) - n + 1)} if n else set()
            for k in range(len(own)):
                if tuple(own[k : k + n]) in windows:
                    hit.update(range(k, k + n))
                    named.add(item)
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (len(own), len(hit), len(named), sha(sorted(named)), bool(hit))
