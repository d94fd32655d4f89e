"""Main text of web pages: a recurrent network labels every block with the whole page in view.

A bidirectional LSTM, written in NumPy, reads the page's blocks in order, each
as a hashed vector of its tag path and of its words.  It is trained on pages
that ``training_pages`` lays out at random, with blocks of known kind.
"""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelab.llm.blocks import Block, Element, page_blocks

PATH, WORDS, HIDDEN = 251, 16, 24
#: Elements with an input of their own beside the hashed path.
_LANDMARKS = ("article", "main", "nav", "header", "footer", "aside", "form", "menu")
_INPUT = PATH + WORDS + 2 * len(_LANDMARKS) + 8

_CONTENT = ["article", "main", "article", 'div class="content"', 'div class="article-body"', 'div id="main-content"', 'div class="post"', 'div class="entry"', 'div class="story text"', 'section class="body"', "div", 'div class="page"']
_OTHER = ["nav", "header", "footer", "aside", "form", "menu", *(f'{tag} class="{word}"' for tag in ("div", "section", "ul", "div") for word in (
    "ad", "ads", "advert", "advertisement", "sponsored", "banner", "promo", "menu", "nav", "navbar", "navigation", "breadcrumb", "sidebar", "widget", "header",
    "footer", "masthead", "copyright", "cookie", "cookies", "consent", "notice", "alert", "popup", "modal", "newsletter", "subscribe", "signup", "login", "search",
    "share", "social", "related", "recommended", "comments", "comment", "replies", "reply", "respond", "discussion", "feedback", "reactions", "tags", "pagination",
    "werbung", "anzeige", "kommentare", "kommentar", "hinweis", "commentaires", "publicite", "comentarios", "publicidad", "commenti", "reacties"))]
#: Class names of readers' comments.
_TALK = "comments comment replies reply respond discussion feedback reactions reviews kommentare kommentar leserkommentare commentaires comentarios commenti reacties".split()
#: Class names that say nothing of what an element holds.
_NEUTRAL = "row col grid flex inner outer wrap wrapper container box item block layout css sm md lg xl mt mb px py w h full auto center left right dark light text font bold theme js module component region slot".split()
#: Markup of single texts in either part.
_MAIN_SHAPES = ["<p>{}</p>", "<p>{}</p>", "<p>{}", "<p><b>{}<br>", "<ul><li>{}</li></ul>", "<ul><li>{}</li><li>{}</li></ul>", "<ol><li>{}<li>{}<li>{}</ol>", "<table><tr><td>{}</td><td>{}</td></tr></table>", "<div>{}</div>", "<section><h2>{}</h2><p>{}</p></section>", "<blockquote>{}</blockquote>"]
_OTHER_SHAPES = ["<p>{}</p>", '<li><a href="/x">{}</a></li>', '<a href="#">{}</a>', "<div>{}</div>", "{}"]
#: Private-use characters that mark a made-up block as other text or main text.
_MARK = "\ue000\ue001"


@lru_cache(maxsize=200_000)
def _hash(word: str) -> int:
    return zlib.crc32(word.encode("utf-8", "surrogatepass"))


class _PathVector:
    """Signed hashes of all names around a place in the page; a name that recurs counts by the logarithm of its number.

    Going from block to block changes only what was closed and opened in between,
    so deep pages take linear time.
    """

    def __init__(self) -> None:
        self.vector = np.zeros(PATH)
        self._at: Element | None = None
        self._counts: Counter = Counter()
        #: Elements closed and opened by the latest move.
        self.left = self.entered = 0

    def landmarks(self) -> list[bool]:
        return [self._counts[name] > 0 for name in _LANDMARKS]

    def _count(self, names: tuple[str, ...], by: int) -> None:
        for name in names:
            if name in ("html", "body"):  # around everything, or left out by the author
                continue
            old = self._counts[name]
            new = self._counts[name] = old + by
            weight = (1 + log(new) if new else 0.0) - (1 + log(old) if old else 0.0)
            h = _hash(name)
            self.vector[h % PATH] += weight if h & 0x10000 else -weight
            self.vector[(h >> 17) % PATH] += weight if h & 0x8000 else -weight

    def move(self, to: Element) -> np.ndarray:
        """The vector at ``to``."""
        entered, at, common = [], self._at, to
        while at is not common:
            if at is not None and (common is None or at.depth >= common.depth):
                self._count(at.names, -1)
                at = at.around
            else:
                entered.append(common)
                common = common.around
        for element in reversed(entered):
            self._count(element.names, 1)
        self.left, self.entered = (self._at.depth if self._at else 0) - (common.depth if common else 0), len(entered)
        self._at = to
        return self.vector


def block_vectors(blocks: list[Block]) -> np.ndarray:
    """One row a block: signed hashes of path parts and of words, landmarks around it and those elsewhere on the page, elements closed and opened before it, length, links, marks and place."""
    out = np.zeros((len(blocks), _INPUT), dtype=np.float32)
    path = _PathVector()
    for k, block in enumerate(blocks):
        out[k, :PATH] = path.move(block.inside)
        out[k, PATH + WORDS : PATH + WORDS + len(_LANDMARKS)] = path.landmarks()
        out[k, -8:-6] = np.log1p(path.left), np.log1p(path.entered)
        h = np.fromiter(map(_hash, block.text.split(" ")), dtype=np.int64)
        out[k, PATH : PATH + WORDS] = np.bincount(h % WORDS, np.where(h & 0x10000, 1, -1), WORDS) / len(h)
        size = len(block.text)
        out[k, -6:] = np.log1p(size) / 6, block.linked / size, min(1.0, 10 * (block.text.count(".") + block.text.count(",")) / size), k / len(blocks), block.text[-1] in ".!?", 1
    if blocks:
        own = out[:, PATH + WORDS : PATH + WORDS + len(_LANDMARKS)]
        out[:, PATH + WORDS + len(_LANDMARKS) : -8] = own.max(axis=0) - own
    return out


def training_pages(count: int, seed: int = 7, nested: float = 0.3) -> Iterator[tuple[list[Block], np.ndarray]]:
    """Made-up pages with the label of every block, 1 for main text.

    A share ``nested`` of them has many elements with many class names inside each part.
    """
    rng = random.Random(seed)

    def words(n: int) -> str:
        if rng.random() < 0.1:  # pages also hold lists of one word and other repetition
            return " ".join([rng.choice(["a", "of", "die", "non"])] * n) + "."
        made = ("".join(rng.choice("bcdfghklmnprstvwz") + rng.choice("aeiouéö") for _ in range(rng.randrange(1, 5))) for _ in range(n))
        return " ".join(w + rng.choice(["", "", "", "", "", ",", "."]) for w in made).capitalize() + rng.choice([".", ".", ""])

    def part(tag: str, label: int, many: bool, talk: bool = False) -> str:
        mark, out = _MARK[label], []
        if rng.random() < (0.8 if label else 0.3):
            level = rng.randrange(1, 4) if label else rng.randrange(2, 5)
            out.append(f"<h{level}>{mark}{words(rng.randrange(2, 14) if label else rng.randrange(1, 4))}</h{level}>")
        for _ in range(rng.randrange(1, 14 if many else 5)):
            n = rng.choice([1, 3, 8, 30, 90]) if label or talk or rng.random() < 0.35 else rng.randrange(1, 9)
            shape = rng.choice(_MAIN_SHAPES if label else _OTHER_SHAPES)
            out.append(re.sub("{}", lambda _: mark + words(n), shape))
        depth = rng.randrange(4, 16) if deep else 0
        inner = "".join(f'<div class="{" ".join(rng.choices(_NEUTRAL, k=rng.randrange(1, 8)))}">' for _ in range(depth))
        return f"<{tag}>{inner}{''.join(out)}{'</div>' * depth}</{tag.split()[0]}>"

    def other() -> str:
        """An element around other text.  Many class names are unknown words, so that structure decides."""
        tag = rng.choice(_OTHER)
        if "class" not in tag or rng.random() < 0.5:
            return tag
        names = " ".join("".join(rng.choices("abcdefghiklmnoprstuvwz", k=rng.randrange(3, 12))) for _ in range(rng.randrange(1, 3)))
        return f'{rng.choice(["div", "section", "ul"])} {rng.choice(["class", "id"])}="{names}"'

    for _ in range(count):
        deep = rng.random() < nested
        before = [part(other(), 0, False) for _ in range(rng.randrange(0, 5))]
        after = [part(other(), 0, rng.random() < 0.3) for _ in range(rng.randrange(0, 5))]
        main = part(rng.choice(_CONTENT), 1, True)
        if rng.random() < 0.5:
            # Readers' comments inside the article are as wordy as it is.
            talk = rng.random() < 0.6
            tag = f'{rng.choice(["div", "section"])} {rng.choice(["class", "id"])}="{rng.choice(["", "user ", "list "])}{rng.choice(_TALK)}"' if talk and rng.random() < 0.8 else other()
            main = main[: main.rindex("</")] + part(tag, 0, rng.random() < 0.5, talk) + main[main.rindex("</") :]
        if rng.random() < 0.4:
            main = f'<div class="{rng.choice(["wrapper", "container", "page", "site", "layout", "row"])}">{main}</div>'
        found = [b for b in page_blocks("<html><body>" + "".join([*before, main, *after])) if b.text[0] in _MARK]
        if found:
            labels = np.array([_MARK.index(b.text[0]) for b in found], dtype=np.float32)
            yield [b._replace(text="".join(c for c in b.text if c not in _MARK) or "-") for b in found], labels


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class BlockLabeller:
    """A bidirectional LSTM with one logistic output a block, which also sees the block's own inputs."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.p = {f"{w}{d}": rng.normal(0, 1 / np.sqrt(n), (n, 4 * HIDDEN)).astype(np.float32) for d in "fb" for w, n in (("x", _INPUT), ("h", HIDDEN))}
        self.p["out"] = rng.normal(0, 0.2, 2 * HIDDEN + _INPUT + 1).astype(np.float32)

    def _run(self, x: np.ndarray, mask: np.ndarray, d: str, keep: list | None = None) -> np.ndarray:
        """Hidden states (time, page, HIDDEN); past a page's end the state stays as it was."""
        times = range(len(x)) if d == "f" else range(len(x) - 1, -1, -1)
        pre = x @ self.p["x" + d]
        h = c = np.zeros((x.shape[1], HIDDEN), dtype=np.float32)
        out = np.zeros((len(x), x.shape[1], HIDDEN), dtype=np.float32)
        for t in times:
            z = pre[t] + h @ self.p["h" + d]
            i, f, o = (_sigmoid(z[:, k * HIDDEN : (k + 1) * HIDDEN] + (k == 1)) for k in range(3))
            g = np.tanh(z[:, 3 * HIDDEN :])
            m = mask[t][:, None]
            new = f * c + i * g
            tc = np.tanh(new)
            if keep is not None:
                keep.append((t, h, c, i, f, o, g, tc, m))
            c, h = m * new + (1 - m) * c, m * (o * tc) + (1 - m) * h
            out[t] = h
        return out

    def _back(self, x: np.ndarray, kept: list, slope: np.ndarray, d: str) -> dict[str, np.ndarray]:
        gx, gh = np.zeros_like(self.p["x" + d]), np.zeros_like(self.p["h" + d])
        dh = dc = np.zeros((x.shape[1], HIDDEN), dtype=np.float32)
        for t, h, c, i, f, o, g, tc, m in reversed(kept):
            dh = dh + slope[t]
            own, down = dh * m, dc * m
            down = down + own * o * (1 - tc**2)
            dz = np.hstack([down * g * i * (1 - i), down * c * f * (1 - f), own * tc * o * (1 - o), down * i * (1 - g**2)])
            gx += x[t].T @ dz
            gh += h.T @ dz
            dh, dc = dh * (1 - m) + dz @ self.p["h" + d].T, dc * (1 - m) + down * f
        return {"x" + d: gx, "h" + d: gh}

    @staticmethod
    def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        x = np.zeros((max(map(len, pages)), len(pages), _INPUT), dtype=np.float32)
        mask = np.zeros(x.shape[:2], dtype=np.float32)
        for k, page in enumerate(pages):
            x[: len(page), k], mask[: len(page), k] = page, 1
        return x, mask

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], epochs: int = 8, batch: int = 40) -> BlockLabeller:
        order = sorted(range(len(pages)), key=lambda k: len(pages[k]))
        groups = [order[a : a + batch] for a in range(0, len(order), batch)]
        mean, square, step = {k: 0 * w for k, w in self.p.items()}, {k: 0 * w for k, w in self.p.items()}, 0
        rng = random.Random(1)
        for _ in range(epochs):
            rng.shuffle(groups)
            for group in groups:
                step += 1
                rate = 0.015 * (1 - 0.95 * step / (epochs * len(groups)))
                x, mask = self._padded([pages[k] for k in group])
                y = np.zeros_like(mask)
                for j, k in enumerate(group):
                    y[: len(labels[k]), j] = labels[k]
                kept = {"f": [], "b": []}
                h = np.concatenate([*(self._run(x, mask, d, kept[d]) for d in "fb"), x], axis=2)
                off = (_sigmoid(h @ self.p["out"][:-1] + self.p["out"][-1]) - y) * mask / mask.sum()
                slopes = {"out": np.append(np.einsum("tb,tbh->h", off, h), off.sum())}
                back = off[:, :, None] * self.p["out"][:-1]
                slopes |= self._back(x, kept["f"], back[:, :, :HIDDEN], "f") | self._back(x, kept["b"], back[:, :, HIDDEN : 2 * HIDDEN], "b")
                for k, s in slopes.items():
                    mean[k], square[k] = 0.9 * mean[k] + 0.1 * s, 0.99 * square[k] + 0.01 * s**2
                    self.p[k] = (self.p[k] - rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
        return self

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, the probability of each block to be main text."""
        out: list[np.ndarray] = [np.zeros(0)] * len(pages)
        order = [k for k in sorted(range(len(pages)), key=lambda k: len(pages[k])) if len(pages[k])]
        while order:
            # Pages of like length run together, about 20,000 blocks at a time.
            take = max(1, min(256, 20_000 // len(pages[order[-1]])))
            group, order = order[-take:], order[:-take]
            x, mask = self._padded([pages[k] for k in group])
            h = np.concatenate([*(self._run(x, mask, d) for d in "fb"), x], axis=2)
            y = _sigmoid(h @ self.p["out"][:-1] + self.p["out"][-1])
            for j, k in enumerate(group):
                out[k] = y[: len(pages[k]), j]
        return out


@lru_cache(maxsize=1)
def trained_labeller(pages: int = 2_400) -> BlockLabeller:
    """The labeller, trained anew in each process that asks for it."""
    made = list(training_pages(pages))
    return BlockLabeller().fit([block_vectors(b) for b, _ in made], [y for _, y in made])


def _extract(model: BlockLabeller):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for a in range(0, len(batch), 500):
                some = batch.iloc[a : a + 500]
                pages = [page_blocks(html) for html in some["html"]]
                chances = model.label([block_vectors(blocks) for blocks in pages])
                texts = ["\n\n".join(b.text for b, c in zip(blocks, own, strict=True) if c >= 0.5) for blocks, own in zip(pages, chances, strict=True)]
                yield some.drop(columns="html").assign(text=texts)

    return run


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id, url, text`` for every row: the blocks of main text, joined by empty lines.

    Null and empty pages, and pages without main text, have an empty text.
    """
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).cast("string").alias("html"))
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    return rows.mapInPandas(_extract(trained_labeller()), f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
