"""Word shingles of many texts at once, as 64-bit hashes in NumPy.

All texts of a batch are laid into one byte buffer, so the cost is a few array
passes per byte instead of Python work per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

SHINGLE_WORDS = 5

#: Bytes of text handled in one go; longer single texts get a buffer of their own.
BLOCK_BYTES = 1 << 18

_ODD = 0x9E3779B97F4A7C15
_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)
_VALUES[ord("A") : ord("Z") + 1] = _VALUES[ord("a") : ord("z") + 1]
_STEP = np.random.default_rng(20240608).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd constant and of its inverse, modulo 2**64."""
    out = []
    for base in (_ODD, pow(_ODD, -1, 1 << 64)):
        p = np.full(n, base, dtype=np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def words_in(texts: list[str | None]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words of all texts: the bytes they lie in, their starts and ends there, their hashes,
    and for each text the number of words before it (one more entry at the end).

    A word is a run of characters other than ASCII white space; A-Z count as a-z.
    """
    raw = [b"" if t is None else t.encode("utf-8", "surrogatepass") for t in texts]
    joined = b"\n".join(raw) + b"\n"
    data = np.frombuffer(joined, dtype=np.uint8)
    ends = np.cumsum([len(r) + 1 for r in raw]) if raw else np.zeros(0, dtype=np.int64)
    size = 1 << max(19, int(len(data)).bit_length())
    power, inverse = _powers(size)
    inside = ~_SEPARATOR[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, stops = edges[::2], edges[1::2]
    total = np.empty(len(data) + 1, dtype=np.uint64)
    total[0] = 0
    np.cumsum(_VALUES[data] * power[: len(data)], out=total[1:])
    hashes = mix((total[stops] - total[starts]) * inverse[starts])
    return joined, starts, stops, hashes, np.concatenate([[0], np.searchsorted(starts, ends)]).astype(np.int64)


def blocks(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about BLOCK_BYTES each."""
    first, held = 0, 0
    for i, t in enumerate(texts):
        if held and held + len(t or "") > BLOCK_BYTES:
            yield first, i
            first, held = i, 0
        held += len(t or "") + 1
    if first < len(texts):
        yield first, len(texts)


def shingle_sets(texts: list[str | None], size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes, ascending.

    A text of fewer words has its whole word sequence as one shingle; a text
    without words, or null, has none.
    """
    for a, b in blocks(texts):
        _, _, _, words, at = words_in(texts[a:b])
        rolled = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
        for k in range(size):
            rolled += words[k : k + len(rolled)] * _STEP[k]
        rolled = mix(rolled)
        for i in range(b - a):
            lo, hi = int(at[i]), int(at[i + 1])
            if hi - lo >= size:
                own = np.sort(rolled[lo : hi - size + 1])
                yield own[np.concatenate([[True], own[1:] != own[:-1]])]
            elif hi > lo:
                yield mix(np.array([(words[lo:hi] * _STEP[: hi - lo]).sum() + np.uint64(hi - lo)], dtype=np.uint64))
            else:
                yield np.zeros(0, dtype=np.uint64)
