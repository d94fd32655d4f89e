"""Language of texts: known words first, then ever shorter character n-grams for unseen words."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelab.llm.texts import labelled_sample

UNKNOWN = "und"
#: Texts that the model is counted on, at most.
SAMPLE = 8_000
#: Words, and n-grams of each size, kept for a language: the most frequent ones.
KEPT = 20_000
LONGEST = 5
#: Words a task remembers before it starts anew.
REMEMBERED = 300_000

_WORD = re.compile(r"[^\W\d_]+")


def _grams(word: str, n: int) -> list[str]:
    """The word's n-grams with its ends marked; the whole if it is shorter."""
    marked = f" {word} "
    return [marked[k : k + n] for k in range(max(1, len(marked) - n + 1))]


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    words: dict[str, Counter] = {}
    for batch in batches:
        for text, lang in zip(batch["text"], batch["label"], strict=True):
            words.setdefault(lang, Counter()).update(_WORD.findall((text or "").lower()))
    rows = []
    for lang, found in words.items():
        rows += [(lang, 0, w, n) for w, n in found.items()]
        for size in range(1, LONGEST + 1):
            grams: Counter = Counter()
            for word, n in found.items():
                for gram in _grams(word, size):
                    grams[gram] += n
            rows += [(lang, size, g, n) for g, n in grams.items()]
    yield pd.DataFrame(rows, columns=["lang", "size", "item", "n"])


class Backoff:
    """Log frequencies by language of words (size 0) and of n-grams of each size."""

    def __init__(self, counts: pd.DataFrame):
        self.langs = sorted(counts["lang"].unique())
        column = {lang: k for k, lang in enumerate(self.langs)}
        self.tables: list[dict[str, np.ndarray]] = []
        for size in range(LONGEST + 1):
            own = counts[counts["size"] == size]
            items = {item: k for k, item in enumerate(own["item"].unique())}
            matrix = np.full((len(items), len(self.langs)), 0.1)
            matrix[own["item"].map(items).to_numpy(dtype=int), own["lang"].map(column).to_numpy(dtype=int)] += own["n"].to_numpy()
            logs = np.log(matrix / np.maximum(matrix.sum(axis=0), 1))
            self.tables.append({item: logs[k] for item, k in items.items()})

    def word(self, word: str) -> np.ndarray:
        """Log likelihood of a word in each language, up to a constant of the word."""
        if word in self.tables[0]:
            return self.tables[0][word]
        for size in range(LONGEST, 0, -1):
            found = [self.tables[size][g] for g in _grams(word, size) if g in self.tables[size]]
            if found:
                return np.mean(found, axis=0)
        return np.zeros(len(self.langs))


def _predict(model: Backoff):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, int] = {}
        table = np.zeros((1 << 12, len(model.langs)))
        for batch in batches:
            langs, scores = [], []
            for text in batch["text"]:
                words = _WORD.findall((text or "").lower())
                if not model.langs or not any(any(map(str.isalpha, word)) for word in words):
                    langs.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                if len(known) > REMEMBERED:
                    known = {}
                for word in set(words).difference(known):
                    if len(known) == len(table):
                        table = np.concatenate([table, np.zeros_like(table)])
                    table[len(known)] = model.word(word)
                    known[word] = len(known)
                total = table[list(map(known.__getitem__, words))].sum(axis=0)
                best = int(np.argmax(total))
                langs.append(model.langs[best])
                scores.append(float(1 / np.exp(np.clip(total - total[best], -700, 0)).sum()))
            yield batch.drop(columns="text").assign(lang_pred=langs, score=np.array(scores, dtype=float))

    return run


def predict_language(documents: DataFrame, learn_from: Column | None = None, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``doc_id, lang_pred, score`` for every row, learned from rows with a language where ``learn_from`` holds.

    ``score`` is the share of the predicted language in the likelihood of all.
    Texts that are null or hold no letter get ``und`` and 0, as do all if there
    is nothing to learn from.
    """
    docs = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    labelled = labelled_sample(docs, documents, lang_col, SAMPLE, learn_from, id_col)
    counts = labelled.mapInPandas(_count, "lang string, size int, item string, n long").groupBy("lang", "size", "item").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang", "size").orderBy(F.desc("n"), "item"))
    top = counts.withColumn("rank", rank).where(F.col("rank") <= KEPT).drop("rank")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInPandas(_predict(Backoff(top.toPandas())), f"doc_id {kind}, lang_pred string, score double")
