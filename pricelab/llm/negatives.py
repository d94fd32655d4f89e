"""Hard negatives of embeddings, found exactly with a tree of split points.

Nearness is the largest inner product.  Vectors get one more component that
makes all of them equally long, so a window of products is a ring of distances
around the anchor.  The tree has two levels of ``ARITY`` split points; a vector
belongs to the leaf of the nearest ones.  Each split point keeps the range of
its distances to the vectors under every sibling.  By the triangle inequality a
subtree whose range does not meet the ring of a search holds no hit and is left
out; the other leaves are compared in full, so no hit is lost.

A search first reads the leaf of its anchor.  What it finds there narrows the
ring for all other leaves.  Leaves are cut into parts, and searches that meet in
one leaf into blocks, so neither a cluster of equal vectors nor many anchors
fall to one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelab.storage import new_run_dir, write_table

#: Vectors that split points are drawn from, at most; every vector is in the tree.
SAMPLE = 20_000
#: Split points of a node.
ARITY = 8
#: Vectors of a leaf, and searches, that meet in one group, about.
PART, BLOCK = 10_000, 5_000

_PLACED = "leaf int, id long, label long, vector binary, asks boolean"
#: Searches of one anchor: for each key the lowest and highest product wanted.
_SEARCH = "leaf int, id long, label long, vector binary, keys array<long>, los array<double>, his array<double>"
_HITS = "id long, key long, hit long, score double"
_RANGES = "k int, low double, high double"


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), dtype="<f8").reshape(len(vectors), -1)


def _apart(points: np.ndarray, count: int) -> np.ndarray:
    """``count`` of the points far from each other; points repeat if there are fewer."""
    chosen = [0]
    near = np.full(len(points), np.inf)
    while len(chosen) < count:
        near = np.minimum(near, ((points - points[chosen[-1]]) ** 2).sum(axis=1))
        chosen.append(int(near.argmax()))
    return points[chosen]


def _distances(x: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Distances of rows of ``x`` to rows of ``points``."""
    squares = (x * x).sum(axis=1)[:, None] + (points * points).sum(axis=1) - 2 * x @ points.T
    return np.sqrt(np.maximum(squares, 0))


class SplitTree:
    """Split points of both levels and, once all vectors are seen, their distance ranges."""

    def __init__(self, sample: np.ndarray, longest: float, arity: int = ARITY):
        self.longest, self.arity = longest, arity
        sample = self.lifted(sample)
        self.roots = _apart(sample[: 64 * arity], arity)
        own = _distances(sample, self.roots).argmin(axis=1)
        parts = [sample[own == r] if (own == r).any() else self.roots[r : r + 1] for r in range(arity)]
        self.points = np.stack([_apart(part[: 64 * arity], arity) for part in parts])
        self.low = self.high = np.zeros(0)

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors with the component that makes them as long as the longest."""
        rest = np.maximum(self.longest**2 - (vectors * vectors).sum(axis=1, keepdims=True), 0)
        return np.hstack([vectors, np.sqrt(rest)])

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        x = self.lifted(vectors)
        root = _distances(x, self.roots).argmin(axis=1)
        leaf = np.zeros(len(x), dtype=np.int32)
        for r in np.unique(root):
            leaf[root == r] = r * self.arity + _distances(x[root == r], self.points[r]).argmin(axis=1)
        return leaf

    def ranges(self, vectors: np.ndarray, leaf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and largest distances of [root, split point, subtree], with the first level as one more root."""
        x, m = self.lifted(vectors), self.arity
        low, high = np.full((m + 1, m, m), np.inf), np.full((m + 1, m, m), -np.inf)
        to_roots = _distances(x, self.roots)
        for r in np.unique(leaf // m):
            mine = leaf // m == r
            low[m, :, r], high[m, :, r] = to_roots[mine].min(axis=0), to_roots[mine].max(axis=0)
            near = _distances(x[mine], self.points[r])
            for s in np.unique(leaf[mine] % m):
                under = near[leaf[mine] % m == s]
                low[r, :, s], high[r, :, s] = under.min(axis=0), under.max(axis=0)
        return low.ravel(), high.ravel()

    def reachable(self, anchors: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
        """Whether each leaf can hold a vector whose product with the anchor is from ``lo`` to ``hi``."""
        m = self.arity
        low, high = self.low.reshape(m + 1, m, m), self.high.reshape(m + 1, m, m)
        q = np.hstack([anchors, np.zeros((len(anchors), 1))])
        both = (q * q).sum(axis=1) + self.longest**2
        # Rounding of distances must never leave a hit out.
        slack = 1e-6 * np.sqrt(both)
        inner = np.sqrt(np.maximum(both - 2 * hi, 0)) - slack
        outer = np.sqrt(np.maximum(both - 2 * lo, 0)) + slack

        def open_(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            far = _distances(q, points)[:, :, None]
            nearest = np.maximum(np.maximum(low - far, far - high), 0)
            return ((nearest <= outer[:, None, None]) & (far + high >= inner[:, None, None])).all(axis=1)

        first = open_(self.roots, low[m], high[m])
        return np.hstack([first[:, r : r + 1] & open_(self.points[r], low[r], high[r]) for r in range(m)])


def _place(tree: SplitTree):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                vectors = np.stack(batch["vector"].to_numpy()).astype("<f8")
                yield batch.assign(leaf=tree.leaves(vectors), vector=[v.tobytes() for v in vectors])[["leaf", "id", "label", "vector", "asks"]]

    return run


def _measure(tree: SplitTree):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        low = high = None
        for batch in batches:
            if len(batch):
                a, b = tree.ranges(_matrix(batch["vector"]), batch["leaf"].to_numpy())
                low, high = (a, b) if low is None else (np.minimum(low, a), np.maximum(high, b))
        if low is not None:
            yield pd.DataFrame({"k": np.arange(len(low), dtype=np.int32), "low": low, "high": high})

    return run


def _visits(tree: SplitTree):
    """The leaves besides its own that a search must read, with the windows that can have hits there."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for a in range(0, len(batch), 500):
                some = batch.iloc[a : a + 500]
                row = np.repeat(np.arange(len(some)), some["keys"].map(len))
                keys, lo, hi = (np.concatenate(some[c].to_numpy()) for c in ("keys", "los", "his"))
                reach = tree.reachable(_matrix(some["vector"])[row], lo, hi)
                reach[np.arange(len(row)), some["leaf"].to_numpy()[row]] = False
                out = []
                for leaf in np.flatnonzero(reach.any(axis=0)):
                    at = np.flatnonzero(reach[:, leaf])
                    cuts = np.flatnonzero(np.diff(row[at], prepend=-1))
                    part = some.iloc[row[at][cuts]][["id", "label", "vector"]].assign(leaf=np.int32(leaf))
                    for name, values in (("keys", keys), ("los", lo), ("his", hi)):
                        part[name] = np.split(values[at], cuts[1:])
                    out.append(part)
                if out:
                    yield pd.concat(out)[["leaf", "id", "label", "vector", "keys", "los", "his"]]

    return run


def _meet(k: int, same: bool):
    """The ``k`` largest products in every window, with rows of the anchor's label or of others."""

    def run(vectors: pd.DataFrame, searches: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"id": np.zeros(0, np.int64), "key": np.zeros(0, np.int64), "hit": np.zeros(0, np.int64), "score": np.zeros(0)})]
        if not len(vectors) or not len(searches):
            return found[0]
        vectors = vectors.drop_duplicates(["id", "label", "vector"])
        ids, labels, members = vectors["id"].to_numpy(), vectors["label"].to_numpy(), _matrix(vectors["vector"])
        for a in range(0, len(searches), 100):
            some = searches.iloc[a : a + 100]
            products = _matrix(some["vector"]) @ members.T
            for scores, own, label, keys, lo, hi in zip(products, some["id"], some["label"], some["keys"], some["los"], some["his"], strict=True):
                fits = (labels == label) & (ids != own) if same else labels != label
                for key, least, most in zip(keys, lo, hi, strict=True):
                    at = np.flatnonzero(fits & (scores >= least) & (scores <= most))
                    if len(at) > k:
                        at = at[scores[at] >= np.partition(scores[at], -k)[-k]]
                    at = at[np.lexsort((ids[at], -scores[at]))[:k]]
                    if len(at):
                        found.append(pd.DataFrame({"id": own, "key": key, "hit": ids[at], "score": scores[at]}))
        return pd.concat(found)

    return run


def _read(placed: DataFrame, searches: DataFrame, k: int, same: bool, folder: str) -> DataFrame:
    """The hits of ``searches`` in the leaves that they name."""
    searches = write_table(searches, f"{folder}/searches")
    parts = placed.groupBy("leaf").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))
    blocks = searches.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    cut = F.broadcast(parts.join(blocks, "leaf"))  # a row a leaf, ARITY ** 2 at most

    def own(n: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(n)).cast("int")

    def each(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    left = placed.join(cut, "leaf").select("leaf", own("parts").alias("part"), each("blocks").alias("block"), "id", "label", "vector")
    right = searches.join(cut, "leaf").select("leaf", each("parts").alias("part"), own("blocks").alias("block"), "id", "label", "vector", "keys", "los", "his")
    on = ["leaf", "part", "block"]
    return write_table(left.groupBy(*on).cogroup(right.groupBy(*on)).applyInPandas(_meet(k, same), _HITS), f"{folder}/hits")


def _search(placed: DataFrame, windows: DataFrame, tree: SplitTree, k: int, same: bool, folder: str) -> DataFrame:
    """``id, key, hit, score, rank``: the ``k`` best hits of each anchor ``id`` in each window ``key, lo, hi``."""
    anchors = placed.where("asks").dropDuplicates(["id"]).drop("asks")

    def grouped(rows: DataFrame) -> DataFrame:
        lists = rows.groupBy("id").agg(F.collect_list(F.struct("key", "lo", "hi")).alias("w"))
        return anchors.join(lists, "id").select("leaf", "id", "label", "vector", F.col("w.key").alias("keys"), F.col("w.lo").alias("los"), F.col("w.hi").alias("his"))

    rank = F.row_number().over(Window.partitionBy("id", "key").orderBy(F.desc("score"), "hit"))
    home = _read(placed, grouped(windows), k, same, f"{folder}/own")
    enough = home.withColumn("rank", rank).where(F.col("rank") == k).select("id", "key", F.col("score").alias("least"))
    narrowed = windows.join(enough, ["id", "key"], "left").withColumn("lo", F.coalesce("least", "lo"))
    away = _read(placed, grouped(narrowed).mapInPandas(_visits(tree), _SEARCH), k, same, f"{folder}/others")
    return home.union(away).withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(
    embeddings: DataFrame,
    anchors: Column,
    n_positives: int = 5,
    n_negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    For every row where ``anchors`` holds: its nearest rows of the same label,
    and for each of these the nearest rows of other labels whose product with
    the anchor is between the two percentages of the positive's.  Ties go to the
    smaller id.  Components and labels are whole numbers; products are exact
    below 2 ** 53.  Rows without an id or label, and vectors that are null, hold
    null or non-finite components or have another length than most, take no
    part.  Equal rows count once; of an anchor id with several vectors one is used.
    """
    spark: SparkSession = embeddings.sparkSession
    folder = new_run_dir(spark, "negatives")
    rows = embeddings.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(anchors, F.lit(False)).alias("asks")
    )
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & ~bad & (F.size("vector") > 0))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    usual = rows.groupBy(F.size("vector").alias("d")).agg(F.count("*").alias("n"), F.max(norm).alias("longest")).orderBy(F.desc("n"), "d").first()
    if usual is None:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    rows = rows.where(F.size("vector") == usual.d)
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toPandas()
    tree = SplitTree(np.stack(sample["vector"].to_numpy()).astype(float), usual.longest)
    placed = write_table(rows.mapInPandas(_place(tree), _PLACED), f"{folder}/placed")
    # (ARITY + 1) * ARITY ** 2 rows.
    ranges = placed.mapInPandas(_measure(tree), _RANGES).groupBy("k").agg(F.min("low").alias("low"), F.max("high").alias("high")).orderBy("k").toPandas()
    tree.low, tree.high = ranges["low"].to_numpy(), ranges["high"].to_numpy()

    everything = placed.where("asks").select("id").distinct().select("id", F.lit(0).cast("long").alias("key"), F.lit(float("-inf")).alias("lo"), F.lit(float("inf")).alias("hi"))
    positives = _search(placed, everything, tree, n_positives, True, f"{folder}/positives")
    positives = write_table(positives.select("id", F.col("hit").alias("key"), F.col("score").alias("positive_score")), f"{folder}/positives/best")
    low, high = (F.col("positive_score") * p / 100 for p in percent)
    windows = positives.select("id", "key", F.ceil(low).cast("double").alias("lo"), F.floor(high).cast("double").alias("hi")).where("lo <= hi")
    found = _search(placed, windows, tree, n_negatives, False, f"{folder}/negatives").join(positives, ["id", "key"])
    return found.select(
        F.col("id").alias("anchor_id"),
        F.col("key").alias("positive_id"),
        "rank",
        F.col("hit").alias("negative_id"),
        F.col("positive_score").cast("long").alias("positive_score"),
        F.col("score").cast("long").alias("negative_score"),
    )
