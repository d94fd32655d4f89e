"""Quality, language and token files on made-up documents."""

from __future__ import annotations

import io
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelab.llm.language import predict_language
from pricelab.llm.quality import quality_scores
from pricelab.llm.tokenfile import TokenFileReader, TokenFileWriter, token_digests, write_token_files
from pricelab.llm.tokens import WordTokens, tokenizer_definition

ODD = [(10_000, None), (10_001, ""), (10_002, " \n"), (10_003, "12 !!"), (10_003, "12 !!"), (None, "no id"), (10_004, "x" * 300_000), (10_005, "la " * 60_000)]


def made_up(n=500, seed=1):
    rng = random.Random(seed)
    rows = []
    for k in range(n):
        lang = ("aa", "bb")[k % 2]
        parts = (("ka", "to", "mi", "ru", "sel"), ("sch", "wer", "ein", "ung", "to"))[k % 2]
        words = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 4))) for _ in range(rng.randrange(20, 200))]
        good = k % 5 != 0
        rows.append((k, " ".join(words) + "." if good else "!! ".join(w.upper() for w in words), lang, int(good)))
    return rows


def test_quality_of_held_out_texts(spark):
    rows = made_up()
    docs = spark.createDataFrame([(i, t) for i, t, *_ in rows] + ODD, "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, *_, q in rows] + [(10_000, None)], "doc_id long, quality long")
    got = [(r.doc_id, r.quality) for r in quality_scores(docs, labels, F.col("doc_id") % 3 != 1).collect()]
    assert len(got) == len(rows) + len(ODD) and all(0 <= s <= 1 for _, s in got)
    score = dict(got)
    held = [r for r in rows if r[0] % 3 == 1]
    assert sum((score[i] >= 0.5) == bool(q) for i, _, _, q in held) >= 0.95 * len(held)
    assert quality_scores(docs.limit(0), labels.limit(0)).collect() == []


def test_language_of_held_out_texts(spark):
    rows = made_up()
    docs = spark.createDataFrame([r[:3] for r in rows] + [(i, t, None) for i, t in ODD], "doc_id long, text string, lang string")
    got = [(r.doc_id, r.lang_pred, r.score) for r in predict_language(docs, F.col("doc_id") % 3 != 1).collect()]
    found = {i: lang for i, lang, _ in got}
    assert len(got) == len(rows) + len(ODD)
    assert sum(found[i] == lang for i, _, lang, _ in rows) >= 0.98 * len(rows)
    assert {found[i] for i in (10_000, 10_001, 10_002, 10_003)} == {"und"}
    mixed = docs.withColumn("text", F.when(F.col("doc_id") == 10_000, "H₂O m²").otherwise(F.when(F.col("doc_id") == 10_001, "² ½").otherwise(F.col("text"))))
    found = {r.doc_id: r.lang_pred for r in predict_language(mixed, F.col("doc_id") % 3 != 1).collect()}
    assert found[10_000] != "und" and found[10_001] == "und"
    assert {r.lang_pred for r in predict_language(docs.withColumn("lang", F.lit(None).cast("string"))).collect()} == {"und"}


def test_token_files_round_trip(spark, scratch):
    rows = [(i, t) for i, t, *_ in made_up(200)] + ODD
    definition = tokenizer_definition()
    files = write_token_files(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), definition, 1, f"{scratch}/ids")
    got = sorted(token_digests(files, f"{scratch}/ids").collect(), key=lambda r: r.start)
    order = sorted(zip(rows, WordTokens(definition).encode([t for _, t in rows]), strict=True), key=lambda x: (x[0][0] is not None, x[0][0] or 0))
    at = 0
    for r, ((doc, _), ids) in zip(got, order, strict=True):
        ids = np.append(ids, 1).astype("<u4")
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32) == (doc, at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)


def test_only_wanted_frames_are_read_and_damage_is_seen():
    out = io.BytesIO()
    writer = TokenFileWriter(out)
    for k in range(40):
        writer.add(k, np.full(20_000, k, dtype=np.uint32))
    writer.finish()
    data = bytearray(out.getvalue())
    assert TokenFileReader(io.BytesIO(data)).find([7, 39, 99]).keys() == {7, 39}
    data[10] ^= 1
    damaged = TokenFileReader(io.BytesIO(data))
    assert damaged.ids(39).tolist() == [39] * 20_000
    with pytest.raises(Exception):
        damaged.ids(0)
