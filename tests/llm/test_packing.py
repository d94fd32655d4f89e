"""Packing: every token once, no overlap, and close to the fewest sequences."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from pricelab.llm.packing import fill_sequences, pack
from pricelab.llm.tokens import WordTokens, tokenizer_definition


@pytest.fixture(scope="module")
def definition():
    return tokenizer_definition()


def texts():
    rng = random.Random(2)
    bits = ["The", "the", "THE,", "Ünd", "don't", "I'LL", "a.b", "x1y22", "...", "<|endoftext|>", "<|ENDOFTEXT|>", "naïve.", "ét", "́", "²", "ΣΑΣ",
            "日本", "\x1c", "\xa0", " z", "😀!", "word###", "İs", "\r\n", "\t", "  "]
    made = [" ".join(rng.choice(bits) for _ in range(rng.randrange(40))) for _ in range(300)]
    return [None, "", " ", "word " * 9000] + made


def test_word_wise_ids_equal_whole_texts(definition):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_str(definition)
    for text, ids in zip(texts(), WordTokens(definition).encode(texts()), strict=True):
        assert ids.tolist() == whole.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_sequences_hold_every_length_and_are_few():
    rng = random.Random(1)
    for size in (1, 30, 3_000, 60_000):
        counts = {}
        for _ in range(size):
            n = min(2048, int(rng.lognormvariate(5.5, 1.1)) + 1)
            counts[n] = counts.get(n, 0) + 1
        plan = fill_sequences(counts)
        held = {}
        for lengths, times in plan:
            assert sum(lengths) <= 2048
            for n in lengths:
                held[n] = held.get(n, 0) + times
        assert held == counts
        least = -(-sum(n * c for n, c in counts.items()) // 2048)
        assert sum(times for _, times in plan) <= least * 1.002 + 1
    assert fill_sequences({}) == []


def test_pieces_fill_sequences_without_gaps(spark, definition):
    rows = [(k, t) for k, t in enumerate(texts())] + [(7, "again"), (None, "no id")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = pack(df, definition).collect()
    own = dict(enumerate(WordTokens(definition).encode([t for _, t in rows])))
    assert sum(r.length for r in got) == sum(len(i) + 1 for i in own.values())
    for r in got:
        if r.doc_id in own and r.doc_id != 7:
            ids = np.append(own[r.doc_id], 0).astype("<u4")[r.start : r.start + r.length]
            assert zlib.crc32(ids.tobytes()) == r.ids_crc32
    places = {}
    for r in got:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for spots in places.values():
        at = 0
        for offset, length in sorted(spots):
            assert offset == at
            at += length
        assert at <= 2048
    assert pack(df.limit(0), definition).collect() == []
    assert os.environ["TOKENIZER_DIR"]
