"""Token ids of many texts, each distinct word tokenized once in a worker.

For tokenizers that treat white space as a mere separator and ignore case: the
ids of a text are then those of its words, one after another.
"""

from __future__ import annotations

import os
from functools import lru_cache
from pathlib import Path

import numpy as np

from pricelab.llm.shingles import blocks, words_in

#: Words a worker remembers, about 50 bytes each; beyond that it starts anew.
REMEMBERED = 3_000_000

DEFAULT_FILE = "word_bpe_49k.json"


def tokenizer_definition(path: str | None = None) -> str:
    """The text of a tokenizer file, by default ``DEFAULT_FILE`` in the folder that TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_text(encoding="utf-8")


#: Words by hash in ascending order, with the place and number of their ids.
_Table = tuple[np.ndarray, np.ndarray, np.ndarray]
_NOTHING: _Table = (np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int32))


def _merged(one: _Table, two: _Table) -> _Table:
    """Both tables as one; no word is in both."""
    new = np.zeros(len(one[0]) + len(two[0]), dtype=bool)
    new[np.searchsorted(one[0], two[0]) + np.arange(len(two[0]))] = True
    out = []
    for a, b in zip(one, two, strict=True):
        values = np.empty(len(new), dtype=a.dtype)
        values[~new], values[new] = a, b
        out.append(values)
    return tuple(out)


class WordTokens:
    """Encodes texts word by word; equal in result to encoding whole texts without special tokens."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=True)
        self._ends = np.zeros(max(vocabulary.values(), default=0) + 1, dtype=bool)
        self._ends[[k for token, k in vocabulary.items() if token.endswith("</w>")]] = True
        self._clear()

    def _encode_parts(self, parts: list[str]) -> list[np.ndarray]:
        """Ids of words or marks.  Joined to one text they take half the time; each ends with a word-end token."""
        found = np.array(self._tokenizer.encode(" ".join(parts), add_special_tokens=False).ids, dtype=np.uint32)
        cuts = np.flatnonzero(self._ends[found]) + 1
        if len(cuts) == len(parts) and (not len(cuts) or cuts[-1] == len(found)):
            return np.split(found, cuts[:-1])
        return [np.array(e.ids, dtype=np.uint32) for e in self._tokenizer.encode_batch_fast(parts, add_special_tokens=False)]

    def _clear(self) -> None:
        self._marks: dict[str, np.ndarray] = {"": np.zeros(0, dtype=np.uint32)}
        self._ids, self._used = np.zeros(1 << 16, dtype=np.uint32), 0
        # Most words, and the few learned last: new words need no copy of the whole table.
        self._most = self._last = _NOTHING

    def _insert(self, keys: np.ndarray, ids: list[np.ndarray]) -> None:
        """Remember the ids of words that are not known yet, given by hash."""
        if not len(keys):
            return
        sizes = np.array([len(i) for i in ids], dtype=np.int32)
        end = self._used + int(sizes.sum())
        if end > len(self._ids):
            grown = np.empty(self._used + end, dtype=np.uint32)
            grown[: self._used] = self._ids[: self._used]
            self._ids = grown
        np.concatenate(ids, out=self._ids[self._used : end])
        first = self._used + np.cumsum(sizes, dtype=np.int64) - sizes
        self._used = end
        order = np.argsort(keys, kind="stable")
        self._last = _merged(self._last, (keys[order], first[order], sizes[order]))
        if len(self._last[0]) > 20_000 + len(self._most[0]) // 4:
            self._most, self._last = _merged(self._most, self._last), _NOTHING

    def _spans(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of words lie, and how many they are; -1 for a word that is not known."""
        first, size = np.zeros(len(keys), dtype=np.int64), np.full(len(keys), -1, dtype=np.int64)
        for known, starts, sizes in (self._most, self._last):
            if len(known):
                at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                hit = known[at] == keys
                first[hit], size[hit] = starts[at[hit]], sizes[at[hit]]
        return first, size

    def _unknown(self, keys: np.ndarray) -> np.ndarray:
        return self._spans(keys)[1] < 0

    def _learn(self, words: list[str], keys: np.ndarray) -> None:
        """Add words with their hashes.  Marks after letters are tokens of their own."""
        cores = [w.rstrip(".,;:!?#*%&$") for w in words]
        split = np.array([c.isalpha() for c in cores], dtype=bool)
        some = np.flatnonzero(split)
        parts, first = np.unique(words_in([" ".join(cores[k] for k in some)])[3], return_index=True)
        new = self._unknown(parts)
        letters = [cores[some[k]] for k in first[new]]
        ids: list[np.ndarray] = []
        for k in range(0, len(letters), 500):
            ids += self._encode_parts(letters[k : k + 500])
        self._insert(parts[new], ids)

        rest = self._unknown(keys)
        marks = {words[k][len(cores[k]) :] for k in np.flatnonzero(split & rest)}.difference(self._marks)
        for mark in marks:
            self._marks[mark] = np.array(self._tokenizer.encode(mark, add_special_tokens=False).ids, dtype=np.uint32)
        marked, whole = np.flatnonzero(split & rest), np.flatnonzero(~split & rest)
        if len(marked):
            first, size = self._spans(words_in([" ".join(cores[k] for k in marked)])[3])
            spans = zip(marked, first.tolist(), size.tolist(), strict=True)
            ids = [np.concatenate([self._ids[a : a + n], self._marks[words[k][len(cores[k]) :]]]) for k, a, n in spans]
            self._insert(keys[marked], ids)
        if len(whole):
            encoded = self._tokenizer.encode_batch_fast([words[k] for k in whole], add_special_tokens=False)
            self._insert(keys[whole], [np.array(e.ids, dtype=np.uint32) for e in encoded])

    def _block(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        data, starts, stops, hashes, at = words_in(texts)
        keys, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self._most[0]) + len(self._last[0]) > REMEMBERED:
            self._clear()
        new = np.flatnonzero(self._unknown(keys))
        if len(new):
            words = [word.lower() if word.isascii() else word for word in (data[starts[k] : stops[k]].decode("utf-8", "replace") for k in first[new])]
            self._learn(words, keys[new])
        first, size = self._spans(keys)
        sizes = size[which]
        before = np.concatenate([[0], np.cumsum(sizes)])
        flat = np.arange(before[-1]) + np.repeat(first[which] - before[:-1], sizes)
        return self._ids[flat], before[at]

    def encode(self, texts: list[str | None]):
        """The ids (unsigned 32-bit) of each text in turn; none for null."""
        for a, b in blocks(texts):
            some = texts[a:b]
            # Special tokens are matched as written, before letters are put in lower case.
            whole = {k for k, t in enumerate(some) if t and "<|" in t}
            ids, at = self._block([None if k in whole else t for k, t in enumerate(some)])
            for k, text in enumerate(some):
                if k in whole:
                    yield np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
                else:
                    yield ids[at[k] : at[k + 1]]


@lru_cache(maxsize=1)
def word_tokens(definition: str) -> WordTokens:
    """One encoder for a worker, whose memory of words lasts over tasks."""
    return WordTokens(definition)
