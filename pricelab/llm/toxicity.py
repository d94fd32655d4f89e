"""Toxicity of texts: a noisy-channel reading of disguised words, then a linear model of the words found."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelab.llm.restore import Restorer, character_model
from pricelab.llm.texts import labelled_sample, tidy

#: Labelled texts that the linear model is fitted on, at most.
SAMPLE = 12_000
#: Tokens a task remembers before it starts anew.
REMEMBERED = 300_000

_WORD = re.compile(r"[^\W\d_]+")


def _features(token: str, restorer: Restorer) -> set[str]:
    """Words of a token, the words it may hide, and their beginnings of 4 to 7 letters."""
    words = _WORD.findall(token)
    hidden = restorer.hidden_word(token)
    if hidden:
        words += [hidden, restorer.hidden_word(token, pairs=True)]
    return {f for w in words for f in (w, *("^" + w[:k] for k in (4, 5, 6, 7) if len(w) > k))}


def _of_text(text: str | None, restorer: Restorer) -> set[str]:
    low = (text or "").lower()
    return {f for t in {*low.split(), *restorer.spaced_words(low)} for f in _features(t, restorer)}


def _tally(model: np.ndarray):
    @tidy
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        restorer, all_, positive = Restorer(model), Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"], strict=True):
                found = _of_text(text, restorer)
                all_.update(found)
                if label:
                    positive.update(found)
        yield pd.DataFrame([(f, n, positive[f]) for f, n in all_.items()], columns=["feature", "n", "hits"])

    return run


def _present(model: np.ndarray, features: list[str]):
    place = {f: k for k, f in enumerate(features)}

    @tidy
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        restorer = Restorer(model)
        for batch in batches:
            found = [sorted(place[f] for f in _of_text(t, restorer) if f in place) for t in batch["text"]]
            yield pd.DataFrame({"label": batch["label"].astype(int), "found": found})

    return run


def _fit(found: list[np.ndarray], labels: np.ndarray, size: int, steps: int = 600) -> np.ndarray:
    """Logistic regression on features that are present or not, by Adam; the last weight is the constant."""
    ids = np.concatenate([np.zeros(0, dtype=np.int64), *found]).astype(np.int64)
    row = np.repeat(np.arange(len(found)), [len(f) for f in found])
    weights, mean, square = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        off = 1 / (1 + np.exp(-(np.bincount(row, weights[ids], len(found)) + weights[-1]))) - labels
        slope = np.append(np.bincount(ids, off[row], size), off.sum()) / len(found) + 1e-4 * np.append(weights[:-1], 0)
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights


def fit_toxicity(labelled: DataFrame, model: np.ndarray) -> dict[str, float]:
    """Weights by feature from ``labelled`` (``text``, ``label`` 0/1), and the constant under the empty string.

    Features must be at least three times as common in toxic texts and pass a
    likelihood-ratio test; all that do are kept, and the size of the sample bounds
    their number.  Without texts of both classes only the constant is set.
    """
    total = labelled.agg(F.count("*").alias("n"), F.sum("label").alias("hits")).first()
    n, hits = total.n, int(total.hits or 0)
    if not n or hits in (0, n):
        return {"": float(np.log((hits + 0.5) / (n - hits + 0.5)))}
    seen = labelled.mapInPandas(_tally(model), "feature string, n long, hits long").groupBy("feature").agg(F.sum("n").alias("n"), F.sum("hits").alias("hits"))
    share = hits / n
    rest = F.col("n") - F.col("hits")
    gain = 2 * (F.col("hits") * F.log(F.col("hits") / (F.col("n") * share)) + F.when(rest > 0, rest * F.log(rest / (F.col("n") * (1 - share)))).otherwise(0))
    telling = seen.where((F.col("hits") >= 3) & (F.col("hits") * (n - hits) > 3 * rest * hits)).withColumn("gain", gain).where("gain > 12")
    features = [r.feature for r in telling.orderBy(F.desc("gain"), "feature").collect()]
    rows = labelled.mapInPandas(_present(model, features), "label int, found array<int>").toPandas()
    weights = _fit([np.asarray(f, dtype=np.int64) for f in rows["found"]], rows["label"].to_numpy(dtype=float), len(features))
    return dict(zip([*features, ""], weights.tolist(), strict=True))


def _score(model: np.ndarray, weights: dict[str, float]):
    @tidy
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        restorer, known = Restorer(model), {}
        for batch in batches:
            scores = []
            for text in batch["text"]:
                low, active = (text or "").lower(), set()
                for token in {*low.split(), *restorer.spaced_words(low)}:
                    found = known.get(token)
                    if found is None:
                        found = known[token] = tuple(f for f in _features(token, restorer) if f in weights)
                    if found:
                        active.update(found)
                scores.append(1 / (1 + np.exp(-np.clip(sum(weights[f] for f in active) + weights[""], -500, 500))))
                if len(known) > REMEMBERED:
                    known = {}
            yield batch.drop(columns="text").assign(toxicity=np.array(scores, dtype=float))

    return run


def toxicity_scores(documents: DataFrame, labels: DataFrame, learn_from: Column | None = None, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """``doc_id, toxicity`` (0 to 1) for every row of ``documents``.

    The character model is counted over all texts; labels (0/1, null for none)
    come from ``labels`` where ``learn_from`` holds.  Null and empty texts get
    the score of a text without any telling word.
    """
    docs = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    model = character_model(docs)
    weights = fit_toxicity(labelled_sample(docs, labels, label_col, SAMPLE, learn_from, id_col).withColumn("label", F.col("label").cast("int")), model)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInPandas(_score(model, weights), f"doc_id {kind}, toxicity double")
