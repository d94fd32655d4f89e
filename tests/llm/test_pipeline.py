"""The whole pipeline on a few made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_keep_clean_documents(spark, scratch):
    rng = random.Random(1)
    words = [f"{a}{b}" for a in ("ba", "ke", "lo", "mi", "nu", "ra") for b in ("st", "rn", "ly", "ve", "m", "on")]
    texts = [" ".join(rng.choice(words) for _ in range(60)) for _ in range(120)]
    passage = " ".join(rng.choice(words) for _ in range(20))
    for k in range(0, 120, 4):
        texts[k] += " idiot"
    texts[1] = texts[2] + " on"
    texts[3] += " " + passage
    texts[5] += " jo@mail.example"
    docs = [(k, t, "en", "s", len(t)) for k, t in enumerate(texts)] + [(900, None, None, None, None)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(k, 1, int(k % 4 == 0)) for k in range(100)], "doc_id long, quality long, toxic long").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()}
    assert kept == {k for k in range(120) if k % 4} - {2, 3} | {900}
