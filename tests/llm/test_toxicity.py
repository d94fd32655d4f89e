"""Disguised words are read back, and held-out texts are scored right.  All texts are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from pricelab.llm.restore import Restorer, character_model
from pricelab.llm.toxicity import toxicity_scores

PLAIN = "the river runs slowly past green fields and old stone houses while children play near water".split()
INSULTS = ["idiot", "moron", "loser"]


def made_up(n=600, seed=1):
    rng = random.Random(seed)
    docs, labels = [], []
    for k in range(n):
        words = [rng.choice(PLAIN) for _ in range(rng.randrange(5, 60))]
        if k % 4 == 0:
            words[rng.randrange(len(words))] = rng.choice(INSULTS)
        docs.append((k, " ".join(words)))
        labels.append((k, int(k % 4 == 0)))
    return docs, labels


def test_disguises_are_read_back(spark):
    docs, _ = made_up()
    restorer = Restorer(character_model(spark.createDataFrame(docs, "doc_id long, text string")))
    for token in ("1d10t", "idi0t", "iiidiiioot", "!d!ot", "idioooot"):
        assert restorer.hidden_word(token) == "idiot", token
    assert list(restorer.spaced_words("you m o r o n and l.0.s.3.r")) == ["moron", "loser"]
    assert restorer.hidden_word("river") is None


def test_stand_ins_anywhere_and_long_disguises(spark):
    docs, _ = made_up()
    restorer = Restorer(character_model(spark.createDataFrame(docs, "doc_id long, text string")))
    for token in ("1d107", "idio7", "!d107,", "idi" + "o" * 60 + "t", "1d1" + "0" * 500 + "7"):
        assert restorer.hidden_word(token) == "idiot", token[:20]
    assert restorer.hidden_word("l0$3r!") == restorer.hidden_word("1053r") == "loser"
    assert restorer.hidden_word("gra$$", pairs=True) == "grass"
    assert [restorer.hidden_word(t) for t in ("river!", "fields).", "1990", "12,000")] == [None] * 4


def test_words_are_found_inside_spaced_runs(spark):
    docs, _ = made_up()
    restorer = Restorer(character_model(spark.createDataFrame(docs, "doc_id long, text string")))
    assert "moron" in restorer.spaced_words("the a m o r o n")
    run = " ".join("theriverrunspastoldstonehouseswhilechildrenplaynearidiotandthewaterrunsslowlypastgreenfields")
    assert {"river", "idiot", "fields"} <= set(restorer.spaced_words(run))
    assert list(restorer.spaced_words("1 2 3 4 5 6")) == []


def test_held_out_and_odd_texts(spark):
    docs, labels = made_up()
    extra = [(1000, None), (1001, ""), (1002, "old stone 1d10t"), (1002, "old stone 1d10t"), (1003, "you m o r o n"), (1005, "old stone idio7"), (1006, "near t h e m o r o n"), (None, "the river"), (1004, "the " * 50_000)]
    df = spark.createDataFrame([(i, t, 1) for i, t in docs + extra], "doc_id long, text string, label int")
    known = spark.createDataFrame([*labels, (1001, None), (None, 1)], "doc_id long, toxic int")
    got = [(r.doc_id, r.toxicity) for r in toxicity_scores(df, known, F.col("doc_id") % 3 != 0).collect()]
    assert len(got) == len(docs) + len(extra)
    score = dict(got)
    truth = dict(labels)
    held = [i for i in truth if i % 3 == 0]
    assert sum((score[i] >= 0.5) == bool(truth[i]) for i in held) >= 0.97 * len(held)
    assert min(score[i] for i in (1002, 1003, 1005, 1006)) > 0.5
    assert max(score[i] for i in (1000, 1001, None, 1004)) < 0.5


def test_without_labels_or_texts(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity_scores(docs, none).count() == 1
    assert toxicity_scores(docs.limit(0), none).count() == 0
