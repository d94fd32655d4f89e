"""Restore disguised words (leetspeak, letters spaced out or repeated) under a character language model."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelab.llm.shingles import blocks
from pricelab.llm.texts import tidy

#: Characters and the letters that they may stand for.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "bg", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}

_LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(chr(c) for c in range(0xDF, 0x100) if c != 0xF7)
_SYMBOLS = len(_LETTERS) + 1
_PLACE = np.zeros(0x181, dtype=np.int64)
_PLACE[[ord(c) for c in _LETTERS]] = np.arange(1, _SYMBOLS)
_OF = {c: k + 1 for k, c in enumerate(_LETTERS)}

_LETTER = r"[^\W_]|[@$!|€£]"
#: Three or more single characters with a mark or space between each two.
SPACED = re.compile(rf"(?<![^\s]){'(?:' + _LETTER + ')'}(?:[ ._*-]{'(?:' + _LETTER + ')'}){{2,}}(?![^\W_])")
_STAND_IN = re.compile(r"[0-9@$!|+(€£]")
_LETTER_OR_SIGN = re.compile(r"[^\W\d_]|[@$]")
_REPEATED = re.compile(r"([^\W\d_])\1\1")
#: Marks that close or quote a word and stand for no letter.
_CLOSING, _OPENING = ".,;:?\"')]}»”’…", "\"'[{«“‘"
#: Words of other divisions of a run count if these are at most so much less likely (natural logarithm).
MARGIN = 4.0
#: Letters of the longest word looked for in a run; longer runs are divided.
LONGEST = 40


@tidy
def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros(_SYMBOLS**3, dtype=np.int64)
    for batch in batches:
        texts = list(batch["text"])
        for a, b in blocks(texts):
            joined = "  ".join(["", *(t for t in texts[a:b] if t), ""]).lower()
            codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype="<u4")
            at = _PLACE[np.minimum(codes, 0x180)]
            total += np.bincount((at[:-2] * _SYMBOLS + at[1:-1]) * _SYMBOLS + at[2:], minlength=len(total))
    some = np.flatnonzero(total)
    yield pd.DataFrame({"gram": some, "n": total[some]})


def character_model(texts: DataFrame) -> np.ndarray:
    """Log probability of a letter after two others, counted over all rows of ``texts`` (column ``text``).

    A fixed alphabet bounds the model at about 200,000 numbers, whatever the input.
    """
    rows = texts.select("text").mapInPandas(_count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full(_SYMBOLS**3, 0.05)
    counts[rows["gram"].to_numpy(dtype=np.int64)] += rows["n"].to_numpy(dtype=np.float64)
    counts = counts.reshape(_SYMBOLS, _SYMBOLS, _SYMBOLS)
    return np.log(counts / counts.sum(axis=2, keepdims=True)).astype(np.float32)


def _options(char: str, repeats: int, pairs: bool) -> list[str]:
    """What a run of one character may stand for; with ``pairs``, two characters are two letters."""
    letters = char if char in _OF else STANDS_FOR.get(char, "")
    return [c * n for c in letters for n in range(2 if pairs and repeats == 2 else 1, min(repeats, 2) + 1)] or [""]


def _divided(options: list[str], last: bool) -> list[str]:
    """The same readings with a word break inside a doubled letter or after it."""
    options = options + [f"{o[0]} {o[0]}" for o in options if len(o) == 2]
    return options if last else options + [o + " " for o in options if o]


def restore(token: str, model: np.ndarray, breaks: bool = False, pairs: bool = False) -> str:
    """The likeliest word behind a token in lower case: a Viterbi search of the lattice of its readings.

    Marks other than letters' stand-ins are dropped; those at either end may be
    either.  With ``breaks`` the token may be several words, set apart by spaces.
    """
    runs = [(m[1], len(m[0])) for m in re.finditer(r"(.)\1*", token, re.DOTALL)]
    gain = float(np.log(len(_LETTERS)))  # else shorter readings would always win
    chance = memoryview(model)
    # Words are kept as chains of their pieces, so that long tokens take linear time.
    states: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
    for place, (char, repeats) in enumerate(runs):
        options = _options(char, repeats, pairs)
        if breaks:
            options = _divided(options, place == len(runs) - 1)
        if place in (0, len(runs) - 1) and char in "!|+(":
            options = [*options, ""]
        after: dict[tuple[int, int], tuple[float, tuple]] = {}
        for (a, b), (score, word) in states.items():
            for option in options:
                x, y, total = a, b, score
                for c in option:
                    z = _OF.get(c, 0)
                    total += chance[x, y, z] + (gain if z else 0)
                    x, y = y, z
                if (x, y) not in after or total > after[x, y][0]:
                    after[x, y] = (total, (word, option) if option else word)
        states = after
    word = max(((score + chance[a, b, 0], word) for (a, b), (score, word) in states.items()), key=lambda s: s[0])[1]
    out = []
    while word:
        word, piece = word
        out.append(piece)
    return "".join(reversed(out))


def divide(letters: str, model: np.ndarray) -> list[str]:
    """Words of the likeliest division of ``letters``, and of others almost as likely, in order of place."""
    n = len(letters)
    at = np.array([0, 0, *(_OF.get(c, 0) for c in letters)])
    inside = np.concatenate([[0.0], np.cumsum(model[at[:-2], at[1:-1], at[2:]], dtype=float)])
    first = model[at[1:-1], 0, at[2:]].astype(float)
    second = np.append(model[0, at[2:-1], at[3:]], 0.0).astype(float)
    end = model[at[1:-1], at[2:], 0].astype(float)
    alone = model[0, at[2:], 0].astype(float)

    def words_from(i: int) -> np.ndarray:
        """Log probability of the words that start at ``i``, by length from 1."""
        stop = min(n, i + LONGEST)
        rest = first[i] + second[i] + inside[i + 2 : stop + 1] - inside[min(i + 2, n)] + end[i + 1 : stop]
        return np.append(first[i] + alone[i], rest)

    spans = [words_from(i) for i in range(n)]
    before, after = np.full(n + 1, -np.inf), np.zeros(n + 1)
    before[0] = 0.0
    for i, own in enumerate(spans):
        reach = slice(i + 1, i + 1 + len(own))
        before[reach] = np.maximum(before[reach], before[i] + own)
    for i in range(n - 1, -1, -1):
        after[i] = (spans[i] + after[i + 1 : i + 1 + len(spans[i])]).max()
    return [letters[i : i + 1 + k] for i, own in enumerate(spans) for k in np.flatnonzero(before[i] + own + after[i + 1 : i + 1 + len(own)] >= after[0] - MARGIN)]


class Restorer:
    """Restores tokens and remembers them, as the same disguises recur."""

    def __init__(self, model: np.ndarray):
        self._model = model
        self._remembered = lru_cache(maxsize=100_000)(lambda token, pairs: restore(token, model, pairs=pairs))

    def hidden_word(self, token: str, pairs: bool = False) -> str | None:
        """The word behind a token that holds stand-ins beside letters, or a letter three times running.

        With ``pairs``, characters that stand twice are read as two letters.
        """
        token = token.rstrip(_CLOSING).lstrip(_OPENING)
        if not (_STAND_IN.search(token.rstrip("!")) and _LETTER_OR_SIGN.search(token) or _REPEATED.search(token)):
            return None
        return self._remembered(token, pairs) if len(token) <= LONGEST else restore(token, self._model, pairs=pairs)

    def spaced_words(self, text: str) -> Iterator[str]:
        """Words whose letters are set apart.  Where one ends and the next starts is found with the character model.

        Rows of bare numbers are no words.
        """
        for found in SPACED.finditer(text):
            if not _LETTER_OR_SIGN.search(found[0]):
                continue
            letters = restore(re.sub(r"[ ._*-]", "", found[0]), self._model, breaks=True).replace(" ", "")
            yield from dict.fromkeys(divide(letters, self._model))
