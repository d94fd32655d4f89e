"""Quality of texts by attention-based multiple-instance learning.

A text is a bag of passages of ``PASSAGE`` words.  Each passage is encoded from
its character classes, word lengths and repetitions; gated attention, learned
from labels of whole texts, weighs the passages, and the weighted mean is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelab.llm.shingles import blocks, mix, words_in
from pricelab.llm.texts import labelled_sample

PASSAGE = 50
#: Labelled texts that the model is fitted on, at most, and their passages.
SAMPLE = 6_000
SAMPLE_PASSAGES = 60
WIDTH = 16

#: Classes of bytes whose share in a passage is a feature; bytes beyond ASCII are letters.
_CLASSES = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".", ",;:", "!", "?", "|", "#$%&*", "\"'()[]{}<>", "-_/\\+=~^@`", "\n"]
_CLASS = np.zeros(256, dtype=np.int64)
for _k, _chars in enumerate(_CLASSES):
    _CLASS[[ord(c) for c in _chars]] = _k + 1
_FEATURES = len(_CLASSES) + 8


def passages(texts: list[str | None]) -> Iterator[np.ndarray]:
    """For each text a matrix with one row of features a passage; texts without words have one row of zeros."""
    for a, b in blocks(texts):
        data, starts, stops, words, at = words_in(texts[a:b])
        data = np.frombuffer(data, dtype=np.uint8)
        lengths = (stops - starts).astype(float)
        for i in range(b - a):
            lo, hi = int(at[i]), int(at[i + 1])
            if hi == lo:
                yield np.zeros((1, _FEATURES))
                continue
            own, cuts = words[lo:hi], np.arange(0, hi - lo, PASSAGE)
            n = np.diff(np.append(cuts, hi - lo)).astype(float)
            first = starts[lo + cuts]
            place = np.repeat(np.arange(len(cuts)), np.diff(np.append(first, stops[hi - 1])))
            kinds = np.bincount(place * 16 + _CLASS[data[first[0] : stops[hi - 1]]], minlength=len(cuts) * 16).reshape(-1, 16)
            chars = kinds.sum(axis=1)
            order = np.argsort(own, kind="stable")
            again = np.zeros(hi - lo)
            again[order[1:]] = own[order[1:]] == own[order[:-1]]
            pairs = mix(own[:-1] * np.uint64(3) + own[1:])
            order = np.argsort(pairs, kind="stable")
            twice = np.zeros(hi - lo)
            twice[order[1:]] = pairs[order[1:]] == pairs[order[:-1]]
            size = lengths[lo:hi]
            out = np.empty((len(cuts), _FEATURES))
            out[:, : len(_CLASSES)] = np.sqrt(kinds[:, 1 : len(_CLASSES) + 1] / chars[:, None])
            for k, values in enumerate((again, twice, size / 10, (size <= 3) * 1.0, (size >= 12) * 1.0, np.append(own[1:] == own[:-1], False) * 1.0)):
                out[:, len(_CLASSES) + k] = np.add.reduceat(values, cuts) / n
            out[:, -2] = n / PASSAGE
            out[:, -1] = np.log1p(hi - lo) / 10
            yield out


class GatedAttention:
    """Passage encoder, gated attention over a text's passages, and a logistic score of their weighted mean."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        shapes = {"encode": (_FEATURES + 1, WIDTH), "tanh": (WIDTH, WIDTH), "gate": (WIDTH, WIDTH), "weigh": (WIDTH,), "score": (WIDTH + 1,)}
        self.p = {k: rng.normal(0, 1 / np.sqrt(s[0]), s) for k, s in shapes.items()}
        self.mean, self.spread = np.zeros(_FEATURES), np.ones(_FEATURES)

    def _forward(self, x: np.ndarray, cuts: np.ndarray, sizes: np.ndarray) -> dict[str, np.ndarray]:
        p, v = self.p, {}
        v["x"] = np.hstack([np.clip((x - self.mean) / self.spread, -8, 8), np.ones((len(x), 1))])
        v["h"] = np.tanh(v["x"] @ p["encode"])
        v["t"], v["g"] = np.tanh(v["h"] @ p["tanh"]), 1 / (1 + np.exp(-(v["h"] @ p["gate"])))
        e = np.exp(np.clip((v["t"] * v["g"]) @ p["weigh"], -30, 30))
        v["a"] = e / np.repeat(np.add.reduceat(e, cuts), sizes)
        v["z"] = np.add.reduceat(v["a"][:, None] * v["h"], cuts)
        v["y"] = 1 / (1 + np.exp(-np.clip(v["z"] @ p["score"][:-1] + p["score"][-1], -500, 500)))
        return v

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, steps: int = 300) -> GatedAttention:
        x, sizes = np.concatenate(bags), np.array([len(b) for b in bags])
        cuts = np.cumsum(sizes) - sizes
        self.mean, self.spread = x.mean(axis=0), x.std(axis=0) + 1e-3
        mean = {k: np.zeros_like(w) for k, w in self.p.items()}
        square = {k: np.zeros_like(w) for k, w in self.p.items()}
        for step in range(1, steps + 1):
            v, p = self._forward(x, cuts, sizes), self.p
            off = (v["y"] - labels) / len(bags)
            each = np.repeat(off, sizes)[:, None] * p["score"][:-1]
            d = {"score": np.append(v["z"].T @ off, off.sum())}
            da = (each * v["h"]).sum(axis=1)
            ds = v["a"] * (da - np.repeat(np.add.reduceat(v["a"] * da, cuts), sizes))
            d["weigh"] = (v["t"] * v["g"]).T @ ds
            dt = ds[:, None] * p["weigh"] * v["g"] * (1 - v["t"] ** 2)
            dg = ds[:, None] * p["weigh"] * v["t"] * v["g"] * (1 - v["g"])
            d["tanh"], d["gate"] = v["h"].T @ dt, v["h"].T @ dg
            dh = each * v["a"][:, None] + dt @ p["tanh"].T + dg @ p["gate"].T
            d["encode"] = v["x"].T @ (dh * (1 - v["h"] ** 2))
            for k, slope in d.items():
                slope = slope + 1e-5 * p[k]
                mean[k], square[k] = 0.9 * mean[k] + 0.1 * slope, 0.999 * square[k] + 0.001 * slope**2
                p[k] -= 0.03 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
        return self

    def score(self, bags: list[np.ndarray]) -> np.ndarray:
        if not bags:
            return np.zeros(0)
        sizes = np.array([len(b) for b in bags])
        return self._forward(np.concatenate(bags), np.cumsum(sizes) - sizes, sizes)["y"]


def _bags(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        # A training text's passages beyond the bound are left out at even steps, never its end.
        some = [b[np.linspace(0, len(b) - 1, min(len(b), SAMPLE_PASSAGES)).astype(int)] for b in passages(list(batch["text"]))]
        yield pd.DataFrame({"label": batch["label"], "bag": [b.astype(np.float32).tobytes() for b in some]})


def fit_quality(labelled: DataFrame) -> GatedAttention:
    """A model from ``labelled`` (``text``, ``label`` 0/1); without labels it scores about one half."""
    rows = labelled.mapInPandas(_bags, "label int, bag binary").toPandas()
    model = GatedAttention()
    bags = [np.frombuffer(b, dtype=np.float32).reshape(-1, _FEATURES).astype(float) for b in rows["bag"]]
    return model.fit(bags, rows["label"].to_numpy(dtype=float)) if bags else model


def _score(model: GatedAttention):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores, held = [], []
            for bag in passages(list(batch["text"])):
                held.append(bag)
                if len(held) == 500:
                    scores.append(model.score(held))
                    held = []
            yield batch.drop(columns="text").assign(quality=np.concatenate([*scores, model.score(held)]))

    return run


def quality_scores(documents: DataFrame, labels: DataFrame, learn_from: Column | None = None, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """``doc_id, quality`` (0 to 1, higher is better) for every row of ``documents``.

    Labels (0/1, null for none) come from ``labels`` where ``learn_from`` holds.
    Null and empty texts are one passage without words.
    """
    docs = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    labelled = labelled_sample(docs, labels, label_col, SAMPLE, learn_from, id_col).withColumn("label", F.col("label").cast("int"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInPandas(_score(fit_quality(labelled)), f"doc_id {kind}, quality double")
